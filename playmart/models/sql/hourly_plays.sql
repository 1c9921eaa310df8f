-- uses: timed_events
SELECT event_date, hour(event_time) AS hour, count(*) AS plays
FROM timed_events
WHERE is_play
GROUP BY ALL
