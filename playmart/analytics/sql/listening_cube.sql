-- uses: timed_events
SELECT grouping(month_start, level, gender)::INT AS rolled_up, month_start, level, gender,
       count(*) AS plays, count(DISTINCT listener) AS listeners,
       coalesce(sum(length), 0)::BIGINT AS seconds
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM timed_events)
WHERE is_play AND ts IS NOT NULL
GROUP BY CUBE (month_start, level, gender)
HAVING count(*) > 0
