-- uses: timed_events
SELECT userid AS user_id,
       count(*) FILTER (page = 'Upgrade' AND event_date < '2025-01-13') AS offers_seen,
       count(*) FILTER (page = 'Submit Upgrade'
                        AND event_date BETWEEN '2025-01-13' AND '2025-01-26') > 0 AS upgraded
FROM timed_events
WHERE userid <> ''
GROUP BY userid
HAVING last(level ORDER BY ts, level)
       FILTER (event_date < '2025-01-13' AND level IS NOT NULL) = 'free'
