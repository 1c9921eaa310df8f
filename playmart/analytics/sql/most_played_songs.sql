-- uses: fact_songplays, dim_songs, dim_artists
SELECT title, name, count(*) AS cnt
FROM fact_songplays f
JOIN dim_songs s ON s.song_id = f.song_id
JOIN dim_artists a ON a.artist_id = f.artist_id
GROUP BY ALL
ORDER BY cnt DESC, title NULLS LAST, name NULLS LAST
LIMIT 10
