-- uses: timed_events
WITH plays AS (FROM timed_events WHERE is_play AND ts IS NOT NULL AND length > 0),
starts AS (
    SELECT s.ts, s.event_time, s.started, count(*) AS playing
    FROM (SELECT ts, event_time, count(*) AS started FROM plays GROUP BY ALL) s
    JOIN plays p ON p.ts <= s.ts AND s.ts < p.ts + 1000 * p.length::HUGEINT
    GROUP BY ALL
)
SELECT event_time::DATE AS event_date, hour(event_time)::INT AS hour,
       sum(started)::BIGINT AS plays_started, max(playing) AS peak_plays,
       first(ts ORDER BY playing DESC, ts) AS peak_ts
FROM starts
GROUP BY ALL
