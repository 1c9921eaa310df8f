WITH items AS (
    SELECT sessionid, iteminsession AS item, count(*) AS n,
           row_number() OVER (PARTITION BY sessionid ORDER BY iteminsession) - 1 AS expected
    FROM log_data
    WHERE sessionid IS NOT NULL AND iteminsession >= 0
    GROUP BY sessionid, iteminsession
)
SELECT sessionid AS session_id, max(item) AS last_item,
       max(item)::BIGINT + 1 - count(*) AS missing_items,
       (min(expected) FILTER (item > expected))::INT AS first_missing,
       (sum(n) - count(*))::BIGINT AS surplus_rows
FROM items
GROUP BY sessionid
HAVING missing_items > 0 OR surplus_rows > 0
