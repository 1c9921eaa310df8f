-- uses: load_log_data, load_song_data
WITH staged (table_name, column_name, staged_share) AS (
    SELECT 'log_data', * FROM (SELECT avg((COLUMNS(*) IS NULL)::DOUBLE) FROM log_data)
                              UNPIVOT INCLUDE NULLS (share FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_data', * FROM (SELECT avg((COLUMNS(*) IS NULL)::DOUBLE) FROM song_data)
                               UNPIVOT INCLUDE NULLS (share FOR name IN (COLUMNS(*)))
), delivered (table_name, column_name, delivered_share) AS (
    SELECT 'log_data', * FROM (SELECT avg((COLUMNS(*) IS NULL)::DOUBLE) FROM load_log_data)
                              UNPIVOT INCLUDE NULLS (share FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_data', * FROM (SELECT avg((COLUMNS(*) IS NULL)::DOUBLE) FROM load_song_data)
                               UNPIVOT INCLUDE NULLS (share FOR name IN (COLUMNS(*)))
)
SELECT *, coalesce(abs(delivered_share - staged_share) > 0.1, false) AS drifted
FROM staged JOIN delivered USING (table_name, column_name)
