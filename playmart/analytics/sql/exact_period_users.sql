-- uses: timed_events
SELECT grain, date_trunc(grain, event_date)::DATE AS period_start, count(*) AS event_count,
       count(DISTINCT userid) AS users
FROM timed_events, unnest(['day', 'week', 'month']) AS grains (grain)
WHERE userid <> '' AND ts IS NOT NULL
GROUP BY ALL
