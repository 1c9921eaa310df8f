-- uses: consecutive_plays
SELECT song, artist, count(*) AS followed, count(*) FILTER (next_ts - ts < 30000) AS skipped,
       skipped / followed AS skip_rate
FROM consecutive_plays
WHERE next_ts IS NOT NULL
GROUP BY song, artist
