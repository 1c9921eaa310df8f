-- uses: raw_documents, load_errors
SELECT file_path, count(*) AS line_count, count(e.reason) AS bad_lines,
       if(bad_lines = 0, 'loaded', 'refused') AS status,
       if(bad_lines = 0, line_count, 0) AS loaded_rows
FROM raw_documents LEFT JOIN load_errors e USING (source, file_path, line_no)
WHERE source = 'events'
GROUP BY file_path
