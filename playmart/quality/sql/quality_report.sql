-- uses: count_check, null_check
WITH lines (part, table_name, column_name, line_text) AS (
    VALUES (1, '', '', '# Data Quality Report'),
           (2, '', '', '# Count Check'),
           (3, '', '', '|Table|Count|Passed|'),
           (4, '', '', '|-----|-----|------|'),
           (6, '', '', '# Null Check'),
           (7, '', '', '|Table|Column|Null|Non-Null|Passed|'),
           (8, '', '', '|-----|------|----|--------|------|')
    UNION ALL
    SELECT 5, table_name, '',
           format('|{}|{}|{}|', table_name, row_count, if(passed, 'True', 'False'))
    FROM count_check
    UNION ALL
    SELECT 9, table_name, column_name,
           format('|{}|{}|{}|{}|{}|', table_name, column_name, null_count, non_null_count,
                  if(passed, 'True', 'False'))
    FROM null_check
)
SELECT (row_number() OVER (ORDER BY part, table_name, column_name))::INT AS line_no, line_text
FROM lines
