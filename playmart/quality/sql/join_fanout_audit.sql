SELECT title, artist_name, catalog_rows, song_ids, count(*) AS log_rows,
       catalog_rows * count(*) AS fact_rows, (catalog_rows - 1) * count(*) AS extra_rows
FROM (
    SELECT title, artist_name, count(*) AS catalog_rows, count(DISTINCT song_id) AS song_ids
    FROM song_data GROUP BY ALL HAVING count(*) > 1
) JOIN log_data ON song = title AND artist = artist_name
GROUP BY title, artist_name, catalog_rows, song_ids
