-- uses: timed_events, load_song_data
SELECT whole_second::VARCHAR || '-' || userid || '-' || song_id AS songplay_id,
       whole_second::DATE AS start_time, userid AS user_id, level, song_id, artist_id,
       sessionid AS session_id, location, useragent AS user_agent
FROM timed_events
ANTI JOIN song_data staged ON song = staged.title AND artist = staged.artist_name
JOIN load_song_data arrived ON song = arrived.title AND artist = arrived.artist_name
