-- uses: raw_documents
WITH kept AS (
    SELECT source, document, count(*) OVER (PARTITION BY source) AS objects
    FROM raw_documents
    WHERE reason IS NULL
), members AS (
    SELECT *, unnest(list_distinct(json_keys(document))) AS json_key FROM kept
)
SELECT source, json_key,
       CASE json_type(document, '$."' || json_key || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS occurrences,
       count(*) / max(objects) AS share,
       bool_or(if(source = 'events',
          json_key IN (SELECT json_path[4:-3] FROM log_json_paths WHERE path_no BETWEEN 1 AND 18),
          json_key IN (SELECT column_name FROM (DESCRIBE song_data)))) AS mapped
FROM members
GROUP BY 1, 2, 3
