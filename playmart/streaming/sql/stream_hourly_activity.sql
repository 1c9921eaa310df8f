-- uses: timed_events
SELECT event_date, hour(event_time)::INT AS hour, level, count(*) AS event_count,
       count(*) FILTER (is_play) AS plays,
       coalesce(sum(length) FILTER (is_play), 0)::BIGINT AS seconds,
       count(*) FILTER (is_error) AS errors
FROM timed_events
WHERE ts IS NOT NULL
GROUP BY ALL
