-- Every event line and song file that is read, with the reason why compaction refuses it, if any.
WITH delivered AS (
    SELECT 'events' AS source, file_path, line_no, line_text AS text,
           split(replace(split(file_path, '/')[-1], '-events.json', ''), '-') AS pieces
    FROM event_lines
    UNION ALL
    SELECT 'songs', file_path, 1, body, NULL FROM song_files
)
SELECT *,
       CASE WHEN len(pieces) <> 3 THEN 'file_name'
            WHEN NOT json_valid(text) THEN 'json'
            WHEN json_type(text) <> 'OBJECT' THEN 'json' END AS reason,
       (CASE WHEN reason IS NULL THEN text END)::JSON AS document
FROM delivered
WHERE file_path LIKE '%.json' AND '/' || file_path NOT LIKE '%/.%'
