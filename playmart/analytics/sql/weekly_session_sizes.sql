-- uses: timed_events
SELECT week_start, {'duration_ms': list(duration_ms), 'events': list(events)} AS metrics
FROM (
    SELECT date_trunc('week', min(event_date))::DATE AS week_start,
           max(ts) - min(ts) AS duration_ms, count(*) AS events
    FROM timed_events
    WHERE sessionid IS NOT NULL AND ts IS NOT NULL
    GROUP BY sessionid
)
GROUP BY week_start
