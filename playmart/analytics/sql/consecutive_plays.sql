-- uses: timed_events
SELECT ts, song, artist, lead(ts) OVER in_session AS next_ts,
       lead(song) OVER in_session AS next_song, lead(artist) OVER in_session AS next_artist
FROM (SELECT DISTINCT sessionid, ts, iteminsession, song, artist FROM timed_events WHERE is_play)
WHERE COLUMNS(*) IS NOT NULL
WINDOW in_session AS (PARTITION BY sessionid ORDER BY ts, iteminsession, song, artist)
