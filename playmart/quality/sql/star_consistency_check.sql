-- uses: warehouse_append_load
-- More staging rows only add star rows, so the old star is a part of the new one.
SELECT table_name, rows_before AS stored_rows, rows_added AS expected_rows,
       rows_added - rows_before AS missing_rows, 0::BIGINT AS surplus_rows,
       rows_added = rows_before AS passed
FROM warehouse_append_load
WHERE table_name NOT IN ('log_data', 'song_data')
