-- uses: timed_events
SELECT sessionid AS session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS event_count,
       count(*) FILTER (is_play) AS plays, count(*) FILTER (is_error) AS errors,
       count(DISTINCT listener) AS users,
       first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM timed_events
WHERE sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY sessionid
