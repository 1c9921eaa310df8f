-- uses: timed_events
SELECT song_id, min(title) AS title, count(song) AS plays,
       count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT listener) AS listeners,
       max(ts) AS last_ts
FROM (SELECT DISTINCT song_id, title, artist_name FROM song_data WHERE song_id IS NOT NULL)
LEFT JOIN timed_events ON song = title AND artist = artist_name
GROUP BY song_id
