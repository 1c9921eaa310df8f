-- uses: match_normalized_songs, match_near_titles
WITH logged AS (
    SELECT song, artist, count(*) AS log_rows
    FROM log_data
    WHERE song IS NOT NULL AND artist IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT title AS song, artist_name AS artist, min(song_id) AS song_id, true AS is_listed
    FROM song_data
    GROUP BY ALL
)
SELECT song, artist, coalesce(listed.song_id, normalized.song_id, near.song_id) AS song_id,
       CASE WHEN is_listed THEN 'exact'
            WHEN normalized.song_id IS NOT NULL THEN 'normalized'
            WHEN near.song_id IS NOT NULL THEN 'near_title'
            ELSE 'none' END AS matched_by,
       logged.log_rows
FROM logged
LEFT JOIN listed USING (song, artist)
LEFT JOIN match_normalized_songs AS normalized USING (song, artist)
LEFT JOIN match_near_titles AS near USING (song, artist)
