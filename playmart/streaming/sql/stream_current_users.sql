-- uses: timed_events
SELECT userid AS user_id,
       last(level ORDER BY ts, level) FILTER (level IS NOT NULL) AS level,
       last(location ORDER BY ts, location) FILTER (location IS NOT NULL) AS location,
       last(useragent ORDER BY ts, useragent) FILTER (useragent IS NOT NULL) AS user_agent,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
       count(*) FILTER (is_play) AS plays
FROM timed_events
WHERE userid <> '' AND ts IS NOT NULL
GROUP BY userid
