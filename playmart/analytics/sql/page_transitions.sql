WITH moves AS (
    SELECT page AS from_page, lead(page) OVER in_session AS to_page,
           lead(ts) OVER in_session - ts AS gap
    FROM (SELECT DISTINCT sessionid, ts, iteminsession, page FROM log_data)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_session AS (PARTITION BY sessionid ORDER BY ts, iteminsession, page)
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share, avg(gap) AS mean_gap_ms
FROM moves
GROUP BY from_page, to_page
