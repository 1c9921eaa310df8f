-- uses: timed_events
SELECT (floor(artist_latitude / 5) * 5)::INT AS cell_latitude,
       (floor(artist_longitude / 5) * 5)::INT AS cell_longitude,
       count(DISTINCT artist_id) AS artists, count(song) AS plays,
       count(DISTINCT listener) AS listeners
FROM song_data LEFT JOIN timed_events ON song = title AND artist = artist_name
WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
GROUP BY ALL
