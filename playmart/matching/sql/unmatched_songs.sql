SELECT song, artist, count(*) AS log_rows
FROM log_data ANTI JOIN song_data ON song = title AND artist = artist_name
WHERE song IS NOT NULL AND artist IS NOT NULL
GROUP BY ALL
