-- uses: timed_events
SELECT e.sessionid AS session_id, e.ts AS error_ts, e.status, p.ts AS play_ts, p.song, p.artist
FROM timed_events e JOIN timed_events p USING (sessionid)
WHERE e.is_error AND p.is_play AND e.ts - p.ts BETWEEN 0 AND 600000
