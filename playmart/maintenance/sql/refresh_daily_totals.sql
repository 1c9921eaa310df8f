-- uses: load_log_data
SELECT *, event_date IN (SELECT epoch_ms(ts)::DATE FROM load_log_data WHERE ts IS NOT NULL)
          AS refreshed
FROM (
    SELECT epoch_ms(ts)::DATE AS event_date, count(*) AS event_count,
           count(*) FILTER (page = 'NextSong' AND status = 200) AS plays,
           count(DISTINCT nullif(userid, '')) AS users
    FROM (FROM log_data UNION FROM load_log_data)
    WHERE ts IS NOT NULL
    GROUP BY 1
)
