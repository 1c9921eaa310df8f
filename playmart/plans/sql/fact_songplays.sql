-- uses: matched_events
SELECT strftime(whole_second, '%Y-%m-%d %H:%M:%S') || '-' || userid || '-' || song_id AS songplay_id,
       whole_second::DATE AS start_time, userid AS user_id, level, song_id, artist_id,
       sessionid AS session_id, location, useragent AS user_agent
FROM matched_events
