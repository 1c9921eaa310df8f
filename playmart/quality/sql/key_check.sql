-- uses: fact_songplays, dim_users, dim_songs, dim_artists
WITH checked (table_name, key_column) AS (
    VALUES ('fact_songplays', 'songplay_id'), ('dim_users', 'user_id'),
           ('dim_songs', 'song_id'), ('dim_artists', 'artist_id')
), ids (table_name, id, n, variants) AS (
    SELECT 'fact_songplays', songplay_id, count(*), count(DISTINCT t)
    FROM fact_songplays t GROUP BY 2
    UNION ALL SELECT 'dim_users', user_id, count(*), count(DISTINCT t) FROM dim_users t GROUP BY 2
    UNION ALL SELECT 'dim_songs', song_id, count(*), count(DISTINCT t) FROM dim_songs t GROUP BY 2
    UNION ALL SELECT 'dim_artists', artist_id, count(*), count(DISTINCT t)
              FROM dim_artists t GROUP BY 2
)
SELECT table_name, key_column,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
       count(id) AS key_count,
       count(id) FILTER (n > 1) AS repeated_keys,
       count(id) FILTER (variants > 1) AS conflicting_keys
FROM checked LEFT JOIN ids USING (table_name)
GROUP BY ALL
