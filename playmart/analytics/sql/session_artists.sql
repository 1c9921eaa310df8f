-- uses: timed_events
SELECT DISTINCT sessionid, artist
FROM timed_events
WHERE is_play AND sessionid IS NOT NULL AND artist IS NOT NULL
