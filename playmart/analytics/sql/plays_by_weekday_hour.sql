-- uses: matched_events
SELECT (slot // 24)::INT AS weekday, (slot % 24)::INT AS hour, count(ts) AS plays,
       count(*) FILTER (level = 'free') AS free_plays,
       count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT listener) AS listeners
FROM range(168) AS week (slot)
LEFT JOIN matched_events ON slot = dayofweek(whole_second) * 24 + hour(whole_second)
GROUP BY slot
