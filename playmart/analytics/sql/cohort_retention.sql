-- uses: timed_events
WITH users AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT userid, date_trunc('week', epoch_ms(min(registration)))::DATE AS cohort_week
        FROM log_data WHERE userid <> '' GROUP BY userid
    )
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_no,
       count(DISTINCT userid) AS active_users, cohort_size,
       count(DISTINCT userid) / cohort_size AS retention
FROM users JOIN timed_events USING (userid)
WHERE event_date >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
