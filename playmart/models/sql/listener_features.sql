-- uses: timed_events
SELECT userid AS user_id, ln(count(*)) AS log_plays, ln(count(DISTINCT event_date)) AS log_days,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share,
       count(*) FILTER (hour(event_time) <= 5) / count(*) AS night_share
FROM timed_events
WHERE is_play AND userid <> '' AND ts IS NOT NULL
GROUP BY userid
