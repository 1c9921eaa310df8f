-- uses: timed_events
SELECT userid AS user_id, count(*) FILTER (event_date < '2025-01-13') AS events_before,
       NOT bool_or(event_date BETWEEN '2025-01-13' AND '2025-01-26') AS lapsed
FROM timed_events
WHERE userid <> ''
GROUP BY userid
HAVING events_before > 0
