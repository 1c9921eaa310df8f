-- uses: load_log_data
WITH candidates AS (
    SELECT *, false AS is_new FROM log_data UNION ALL SELECT *, true FROM load_log_data
)
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
       ts AS last_ts,
       CASE WHEN bool_and(is_new) OVER (PARTITION BY userid) THEN 'inserted'
            WHEN is_new THEN 'updated' ELSE 'unchanged' END AS change
FROM candidates
WHERE userid IS NOT NULL AND page = 'NextSong' AND status = 200
QUALIFY row_number() OVER (
    PARTITION BY userid
    ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST, lastname DESC NULLS LAST,
             firstname DESC NULLS LAST, gender DESC NULLS LAST, is_new
) = 1
