WITH listed AS (
    SELECT 'log_data' AS table_name, column_name, column_type FROM (DESCRIBE log_data)
    UNION ALL SELECT 'song_data', column_name, column_type FROM (DESCRIBE song_data)
), cells (table_name, column_name, value) AS (
    SELECT 'log_data', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM log_data) ON COLUMNS(*))
    UNION ALL
    SELECT 'song_data', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM song_data) ON COLUMNS(*))
), counted AS (
    SELECT table_name, column_name, column_type = 'VARCHAR' AS is_text, value, count(value) AS n
    FROM listed LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, count(value) AS distinct_count, max(n) AS top_count,
       if(is_text, coalesce(max(n) FILTER (value = ''), 0), NULL) AS empty_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length,
       min(if(is_text, NULL, value)::DECIMAL(38, 5)) AS min_value,
       max(if(is_text, NULL, value)::DECIMAL(38, 5)) AS max_value
FROM counted
GROUP BY table_name, column_name, is_text
