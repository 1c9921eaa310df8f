-- uses: timed_events
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM timed_events
WHERE is_play AND userid IS NOT NULL
