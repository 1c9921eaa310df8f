SELECT artist_id,
       (SELECT artist_name FROM song_data s WHERE s.artist_id = a.artist_id AND artist_name <> ''
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS name,
       (SELECT artist_location FROM song_data s
        WHERE s.artist_id = a.artist_id AND artist_location <> ''
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS location,
       latitude, longitude, name_count, catalog_rows
FROM (
    SELECT artist_id, count(DISTINCT nullif(artist_name, '')) AS name_count,
           count(*) AS catalog_rows
    FROM song_data WHERE artist_id IS NOT NULL GROUP BY 1
) a
LEFT JOIN (
    SELECT DISTINCT ON (artist_id)
           artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_data
    WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    GROUP BY 1, 2, 3 ORDER BY count(*) DESC, 2, 3
) USING (artist_id)
