-- uses: timed_events
SELECT artist_id, (row_number() OVER (ORDER BY count(song) DESC, artist_id))::INT AS chart_rank,
       min(artist_name) AS name, count(song) AS plays, count(DISTINCT listener) AS listeners,
       count(DISTINCT song) AS titles_played
FROM (SELECT DISTINCT artist_id, title, artist_name FROM song_data WHERE artist_id IS NOT NULL)
LEFT JOIN timed_events ON song = title AND artist = artist_name
GROUP BY artist_id
HAVING plays > 0
QUALIFY chart_rank <= 100
