WITH days AS (
    SELECT epoch_ms(ts)::DATE AS event_date, count(*) AS total, count(COLUMNS(*))
    FROM log_data
    GROUP BY 1
)
SELECT event_date, column_name, total - non_null_count AS null_count, non_null_count,
       5 * null_count <= total AS within_threshold
FROM (
    UNPIVOT days ON COLUMNS(* EXCLUDE (event_date, total))
    INTO NAME column_name VALUE non_null_count
)
