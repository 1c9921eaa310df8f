-- uses: timed_events
WITH flagged AS (
    SELECT userid, ts, is_play,
           ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000 AS after_pause
    FROM timed_events
    WHERE userid <> '' AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userid ORDER BY ts) AS visit
    FROM flagged
)
SELECT userid AS user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS event_count,
       count(*) FILTER (is_play) AS plays
FROM numbered
GROUP BY userid, visit
