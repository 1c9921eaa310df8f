-- uses: fact_songplays, dim_users, dim_songs, dim_artists, dim_time
WITH links (dimension, is_null, matches) AS (
    SELECT 'dim_users', user_id IS NULL,
           (SELECT count(*) FROM dim_users d WHERE d.user_id = f.user_id) FROM fact_songplays f
    UNION ALL
    SELECT 'dim_songs', song_id IS NULL,
           (SELECT count(*) FROM dim_songs d WHERE d.song_id = f.song_id) FROM fact_songplays f
    UNION ALL
    SELECT 'dim_artists', artist_id IS NULL,
           (SELECT count(*) FROM dim_artists d WHERE d.artist_id = f.artist_id)
    FROM fact_songplays f
    UNION ALL
    SELECT 'dim_time', start_time IS NULL,
           (SELECT count(*) FROM dim_time d WHERE d.start_time = f.start_time) FROM fact_songplays f
)
SELECT dimension,
       count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (NOT is_null AND matches = 0) AS orphan_rows,
       count(*) FILTER (matches = 1) AS single_rows,
       count(*) FILTER (matches > 1) AS multiple_rows,
       coalesce(sum(matches), 0)::BIGINT AS joined_rows
FROM unnest(['dim_users', 'dim_songs', 'dim_artists', 'dim_time']) AS listed (dimension)
LEFT JOIN links USING (dimension)
GROUP BY ALL
