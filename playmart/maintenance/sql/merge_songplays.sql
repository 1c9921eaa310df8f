-- uses: load_log_data
WITH requests AS (
    SELECT *, 'existing' AS origin FROM log_data UNION ALL SELECT *, 'inserted' FROM load_log_data
)
SELECT DISTINCT ON (songplay_id)
       epoch_ms(ts // 1000 * 1000)::VARCHAR || '-' || userid || '-' || song_id AS songplay_id,
       epoch_ms(ts // 1000 * 1000)::DATE AS start_time, userid AS user_id, level, song_id,
       artist_id, sessionid AS session_id, location, useragent AS user_agent, origin
FROM requests JOIN song_data ON song = title AND artist = artist_name
WHERE songplay_id IS NOT NULL
ORDER BY origin, ts, user_id, level, song_id, artist_id, session_id, location, user_agent
