-- uses: raw_documents, raw_values
-- The documents that load, each with a map from column name to value.
SELECT source, file_path, line_no, pieces, fields
FROM raw_documents
JOIN (
    SELECT source, file_path, line_no, map_from_entries(list((name, value))) AS fields
    FROM raw_values
    GROUP BY ALL
    HAVING count(fault) = 0
) USING (source, file_path, line_no)
