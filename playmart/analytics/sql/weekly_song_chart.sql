-- uses: timed_events
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song, artist))::INT
              AS chart_rank
    FROM (
        SELECT date_trunc('week', event_date)::DATE AS week_start, song, artist, count(*) AS plays
        FROM timed_events
        WHERE is_play AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this.week_start, this.chart_rank, this.song, this.artist, this.plays,
       earlier.chart_rank AS previous_rank,
       (count(*) OVER (PARTITION BY this.song, this.artist ORDER BY this.week_start))::INT
           AS weeks_on_chart
FROM ranked this
LEFT JOIN ranked earlier ON earlier.week_start = this.week_start - 7
                        AND earlier.song = this.song AND earlier.artist = this.artist
WHERE this.chart_rank <= 20
