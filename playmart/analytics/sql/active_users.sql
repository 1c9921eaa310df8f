-- uses: timed_events
WITH visits AS (
    SELECT DISTINCT userid, event_date AS day, min(event_date) OVER (PARTITION BY userid) AS joined
    FROM timed_events
    WHERE userid <> '' AND ts IS NOT NULL
)
SELECT event_date,
       count(DISTINCT userid) FILTER (day = event_date) AS users_1d,
       count(DISTINCT userid) FILTER (day > event_date - 7) AS users_7d,
       count(DISTINCT userid) AS users_30d,
       count(DISTINCT userid) FILTER (joined = event_date) AS new_users,
       users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM visits)
JOIN visits ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date
