-- uses: count_check, load_log_data, load_song_data
WITH all_events AS (FROM log_data UNION ALL FROM load_log_data),
all_songs AS (FROM song_data UNION ALL FROM load_song_data),
added (table_name, rows_added) AS (
    SELECT 'log_data', count(*) FROM load_log_data
    UNION ALL SELECT 'song_data', count(*) FROM load_song_data
    UNION ALL SELECT 'fact_songplays', count(*)
              FROM all_events JOIN all_songs ON song = title AND artist = artist_name
    UNION ALL SELECT 'dim_users', count(userid)
              FROM all_events WHERE page = 'NextSong' AND status = 200
    UNION ALL SELECT 'dim_songs', count(*) FROM all_songs
    UNION ALL SELECT 'dim_artists', count(*) FROM all_songs
    UNION ALL SELECT 'dim_time', count(*) FROM all_events
)
SELECT table_name, row_count AS rows_before, rows_added, row_count + rows_added AS rows_after
FROM count_check JOIN added USING (table_name)
