-- uses: timed_events
SELECT artist, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM timed_events
WHERE is_play AND userid <> '' AND artist IS NOT NULL
GROUP BY ALL
