SELECT song, artist, count(*) AS log_rows
FROM log_data
WHERE song IS NOT NULL AND artist IS NOT NULL
GROUP BY ALL
