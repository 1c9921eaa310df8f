-- uses: session_artists
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY artist) AS sessions FROM session_artists),
pairs AS (
    SELECT a.artist, b.artist AS similar_artist, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.sessionid = b.sessionid AND a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions
    HAVING count(*) >= 3
)
SELECT artist,
       (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, similar_artist))::INT
           AS similar_rank,
       similar_artist, shared_sessions, similarity
FROM pairs
QUALIFY similar_rank <= 10
