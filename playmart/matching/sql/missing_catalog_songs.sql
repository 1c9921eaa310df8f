-- uses: timed_events
SELECT song, artist, count(*) AS plays, count(DISTINCT listener) AS listeners,
       min(ts) AS first_ts, max(ts) AS last_ts,
       EXISTS (FROM song_data known WHERE known.artist_name = artist) AS artist_known
FROM timed_events ANTI JOIN song_data ON song = title AND artist = artist_name
WHERE is_play AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY song, artist
