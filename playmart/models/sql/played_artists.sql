-- uses: timed_events
SELECT userid AS user_id, event_date < '2025-01-13' AS is_training, list(DISTINCT artist) AS artists
FROM timed_events
WHERE is_play AND userid <> '' AND artist IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
