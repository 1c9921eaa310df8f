-- uses: timed_events
WITH users AS (
    SELECT userid AS user_id,
           list(ts) FILTER (is_play AND level = 'free') AS free_plays,
           list(ts) FILTER (page = 'Upgrade') AS offers,
           list(ts) FILTER (page = 'Submit Upgrade') AS submits,
           list(ts) FILTER (is_play AND level = 'paid') AS paid_plays
    FROM timed_events
    WHERE userid <> '' AND ts IS NOT NULL
    GROUP BY userid
), listening AS (SELECT *, list_min(free_plays) AS free_play_ts FROM users),
offered AS (SELECT *, list_min([t FOR t IN offers IF t > free_play_ts]) AS offer_ts FROM listening),
submitted AS (SELECT *, list_min([t FOR t IN submits IF t > offer_ts]) AS submit_ts FROM offered),
paying AS (
    SELECT *, list_min([t FOR t IN paid_plays IF t > submit_ts]) AS paid_play_ts FROM submitted
)
SELECT user_id, free_play_ts, offer_ts, submit_ts, paid_play_ts,
       list_count([free_play_ts, offer_ts, submit_ts, paid_play_ts])::INT AS stage_reached,
       if(submit_ts IS NULL, NULL, len([t FOR t IN free_plays IF t < submit_ts]))
           AS free_plays_before
FROM paying
WHERE free_play_ts IS NOT NULL
