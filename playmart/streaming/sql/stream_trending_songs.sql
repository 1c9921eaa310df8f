-- uses: timed_events
SELECT window_start_ts,
       (row_number() OVER (PARTITION BY window_start_ts ORDER BY plays DESC, song, artist))::INT
           AS chart_rank,
       song, artist, plays
FROM (
    SELECT (floor(ts / 21600000)::BIGINT - back) * 21600000 AS window_start_ts, song, artist,
           count(*) AS plays
    FROM timed_events, range(4) AS slides (back)
    WHERE is_play AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
    GROUP BY ALL
)
QUALIFY chart_rank <= 10
