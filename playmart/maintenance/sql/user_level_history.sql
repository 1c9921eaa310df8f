WITH starts AS (
    SELECT userid, ts, max(level) AS level
    FROM log_data
    WHERE userid <> '' AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, ts
    QUALIFY max(level) IS DISTINCT FROM lag(max(level)) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT userid AS user_id, (row_number() OVER in_time)::INT AS version, level, ts AS valid_from_ts,
       lead(ts) OVER in_time AS valid_to_ts, valid_to_ts IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY userid ORDER BY ts)
