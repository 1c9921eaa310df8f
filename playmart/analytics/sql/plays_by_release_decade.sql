-- uses: timed_events
SELECT if(year > 0, year // 10 * 10, 0)::INT AS decade, count(DISTINCT row_no) AS catalog_rows,
       count(DISTINCT row_no) FILTER (song IS NOT NULL) AS played_rows, count(song) AS plays,
       count(DISTINCT listener) AS listeners,
       coalesce(sum(duration) FILTER (song IS NOT NULL), 0)::DECIMAL(28, 5) AS seconds
FROM (SELECT *, row_number() OVER () AS row_no FROM song_data)
LEFT JOIN timed_events ON song = title AND artist = artist_name
GROUP BY 1
