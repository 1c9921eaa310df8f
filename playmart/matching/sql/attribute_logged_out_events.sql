WITH timed AS (FROM log_data WHERE sessionid IS NOT NULL AND ts IS NOT NULL),
named AS (SELECT sessionid, ts, min(userid) AS userid FROM timed WHERE userid <> '' GROUP BY ALL)
SELECT a.sessionid AS session_id, a.iteminsession AS item_in_session, a.ts, a.page,
       coalesce(later.userid, earlier.userid) AS user_id,
       CASE WHEN later.ts IS NOT NULL THEN 'next'
            WHEN earlier.ts IS NOT NULL THEN 'previous' ELSE 'none' END AS direction,
       abs(coalesce(later.ts, earlier.ts) - a.ts) AS gap_ms
FROM timed a
ASOF LEFT JOIN named later ON a.sessionid = later.sessionid AND a.ts <= later.ts
ASOF LEFT JOIN named earlier ON a.sessionid = earlier.sessionid AND a.ts > earlier.ts
WHERE coalesce(a.userid, '') = ''
