-- uses: timed_events
WITH plays AS (
    SELECT *, event_date - (dense_rank() OVER (PARTITION BY userid ORDER BY event_date))::INT AS run
    FROM timed_events
    WHERE is_play AND userid <> '' AND ts IS NOT NULL
), measured AS (
    SELECT *, count(DISTINCT event_date) OVER (PARTITION BY userid, run) AS streak,
           count(*) OVER (PARTITION BY userid, artist) AS artist_plays
    FROM plays
)
SELECT userid AS user_id, count(*) AS plays, count(DISTINCT artist) AS artists,
       coalesce(sum(length), 0)::BIGINT AS seconds,
       min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_date)::INT AS active_days, max(streak)::INT AS longest_streak,
       first(artist ORDER BY artist_plays DESC, artist) FILTER (artist IS NOT NULL) AS top_artist
FROM measured
GROUP BY userid
