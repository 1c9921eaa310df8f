-- uses: session_artists
WITH RECURSIVE baskets AS (SELECT count(DISTINCT sessionid) AS total FROM session_artists),
held (sessionid, artists) AS (
    SELECT DISTINCT sessionid, []::VARCHAR[] FROM session_artists
    UNION ALL
    SELECT sessionid, list_append(artists, artist)
    FROM held JOIN session_artists USING (sessionid), baskets
    WHERE len(artists) = 0 OR (len(artists) < 4 AND artist > artists[-1])
    QUALIFY count(*) OVER (PARTITION BY artists, artist) >= greatest(10, total * 0.002)
)
SELECT artists, len(artists)::INT AS set_size, count(*) AS sessions, count(*) / total AS support
FROM held, baskets
WHERE len(artists) >= 2
GROUP BY artists, total
