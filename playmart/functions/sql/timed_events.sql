-- Staged events with their UTC time, that time cut toward zero to seconds, and their listener.
SELECT *,
       epoch_ms(ts) AS event_time,
       epoch_ms(ts)::DATE AS event_date,
       epoch_ms(ts // 1000 * 1000) AS whole_second,
       nullif(userid, '') AS listener,
       coalesce(page = 'NextSong' AND status = 200, false) AS is_play,
       coalesce(status >= 400, false) AS is_error
FROM log_data
