-- uses: timed_events
WITH hours AS (
    SELECT event_date, h::INT AS hour, count(*) FILTER (hour(event_time) = h) AS event_count
    FROM timed_events, range(24) AS clock (h)
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, median(event_count) OVER (PARTITION BY hour) AS usual_count,
       CASE WHEN 3 * event_count < usual_count THEN 'low'
            WHEN event_count > 3 * usual_count THEN 'high' ELSE 'normal' END AS verdict
FROM hours
