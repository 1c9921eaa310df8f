-- uses: null_check, fact_songplays, dim_users, dim_songs, dim_artists, dim_time
WITH lapsed AS (
    SELECT userid AS id FROM log_data WHERE userid <> ''
    GROUP BY 1 HAVING max(ts) < epoch_ms(TIMESTAMP '2025-01-01')
), events_left AS (
    FROM log_data ANTI JOIN lapsed ON userid = id
    UNION ALL BY NAME
    SELECT * EXCLUDE (userid, firstname, lastname, gender, location, registration, useragent)
    FROM log_data SEMI JOIN lapsed ON userid = id
), plays_left AS (
    FROM fact_songplays ANTI JOIN lapsed ON user_id = id
    UNION ALL BY NAME
    SELECT * EXCLUDE (songplay_id, user_id, location, user_agent)
    FROM fact_songplays SEMI JOIN lapsed ON user_id = id
), users_left AS (
    FROM dim_users ANTI JOIN lapsed ON user_id = id
), stored (table_name, cells) AS (
    SELECT 'log_data', to_json(t) FROM events_left t
    UNION ALL SELECT 'song_data', to_json(t) FROM song_data t
    UNION ALL SELECT 'fact_songplays', to_json(t) FROM plays_left t
    UNION ALL SELECT 'dim_users', to_json(t) FROM users_left t
    UNION ALL SELECT 'dim_songs', to_json(t) FROM dim_songs t
    UNION ALL SELECT 'dim_artists', to_json(t) FROM dim_artists t
    UNION ALL SELECT 'dim_time', to_json(t) FROM dim_time t
)
SELECT table_name, column_name, count(cells) AS row_count,
       count(cells ->> column_name) AS non_null_count,
       count(DISTINCT cells ->> column_name) AS distinct_count,
       null_check.non_null_count - count(cells ->> column_name) AS erased_count
FROM null_check LEFT JOIN stored USING (table_name)
GROUP BY table_name, column_name, null_check.non_null_count
