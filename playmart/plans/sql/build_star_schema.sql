-- uses: fact_songplays, dim_users, dim_songs, dim_artists, dim_time
SELECT 'fact_songplays' AS table_name, 1 AS step_no,
       count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM fact_songplays t
UNION ALL SELECT 'dim_users', 2, count(*), count(DISTINCT t) FROM dim_users t
UNION ALL SELECT 'dim_songs', 3, count(*), count(DISTINCT t) FROM dim_songs t
UNION ALL SELECT 'dim_artists', 4, count(*), count(DISTINCT t) FROM dim_artists t
UNION ALL SELECT 'dim_time', 5, count(*), count(DISTINCT t) FROM dim_time t
