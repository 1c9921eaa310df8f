-- uses: stream_load_events
WITH unstaged AS (
    SELECT file_path, to_json(struct_pack(*COLUMNS(* EXCLUDE (file_path, line_no)))) AS event
    FROM stream_load_events
    WHERE event NOT IN (SELECT to_json(log_data) FROM log_data)
), firsts AS (
    SELECT min(file_path) AS file_path FROM unstaged GROUP BY event
)
SELECT file_path, row_count,
       (SELECT count(*) FROM firsts WHERE file_path = files.file_path) AS new_rows,
       row_count - unstaged_rows AS staged_rows,
       unstaged_rows - (SELECT count(*) FROM firsts WHERE file_path = files.file_path)
           AS repeated_rows
FROM (SELECT file_path, count(*) AS row_count FROM stream_load_events GROUP BY ALL) AS files,
     LATERAL (SELECT count(*) AS unstaged_rows FROM unstaged WHERE file_path = files.file_path)
