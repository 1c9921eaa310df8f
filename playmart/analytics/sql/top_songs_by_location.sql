-- uses: matched_events
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, song_id))::INT
           AS chart_rank,
       song_id, count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM matched_events
WHERE song_id IS NOT NULL
GROUP BY location, song_id
QUALIFY chart_rank <= 3
