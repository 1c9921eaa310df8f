-- uses: build_star_schema
SELECT *, row_count <> 0 AS passed
FROM (
    SELECT table_name, row_count FROM build_star_schema
    UNION ALL SELECT 'log_data', count(*) FROM log_data
    UNION ALL SELECT 'song_data', count(*) FROM song_data
)
