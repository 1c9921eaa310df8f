-- uses: raw_documents, raw_values
SELECT source, file_path, line_no, reason, NULL::VARCHAR AS column_name
FROM raw_documents
WHERE reason IS NOT NULL
UNION ALL
SELECT source, file_path, line_no, arg_min(fault, place), arg_min(name, place)
FROM raw_values
WHERE fault IS NOT NULL
GROUP BY ALL
