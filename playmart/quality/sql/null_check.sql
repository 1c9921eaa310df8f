-- uses: count_check, fact_songplays, dim_users, dim_songs, dim_artists, dim_time
WITH filled (table_name, column_name, non_null_count) AS (
    SELECT 'log_data', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM log_data) ON COLUMNS(*))
    UNION ALL
    SELECT 'song_data', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM song_data) ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_songplays', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM fact_songplays) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_users', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_users) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_songs', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_songs) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_artists', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_artists) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_time', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_time) ON COLUMNS(*))
)
SELECT table_name, column_name, row_count - non_null_count AS null_count, non_null_count,
       null_count * 0.2 < row_count AS passed, 5 * null_count <= row_count AS within_threshold
FROM filled JOIN count_check USING (table_name)
