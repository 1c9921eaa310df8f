-- uses: timed_events
SELECT e.*, s.*
FROM timed_events e
JOIN song_data s ON e.song = s.title AND e.artist = s.artist_name
