-- uses: timed_events
SELECT whole_second::DATE AS event_date, count(*) AS log_rows,
       count(*) FILTER (song IS NULL OR artist IS NULL) AS songless_rows,
       count(*) FILTER (matches > 0) AS matched_rows,
       log_rows - songless_rows - matched_rows AS unmatched_rows,
       sum(matches)::BIGINT AS fact_rows,
       matched_rows / nullif(matched_rows + unmatched_rows, 0) AS match_rate
FROM (
    SELECT whole_second, song, artist,
           (SELECT count(*) FROM song_data WHERE title = song AND artist_name = artist) AS matches
    FROM timed_events
)
GROUP BY 1
