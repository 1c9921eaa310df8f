-- uses: unmatched_songs
-- DuckDB counts edits in bytes, so each pair's code points are first renamed to single bytes.
WITH pairs AS (
    SELECT song, artist, song_id, title, log_rows,
           list_distinct(regexp_extract_all(song || title, '(?s).')) AS alphabet
    FROM unmatched_songs JOIN song_data ON artist = artist_name
    WHERE song_id IS NOT NULL AND abs(length(song) - length(title)) <= 2
), renamed AS (
    SELECT *, [array_to_string([chr(list_position(alphabet, c))
                                FOR c IN regexp_extract_all(t, '(?s).')], '')
               FOR t IN [song, title]] AS texts
    FROM pairs
)
SELECT DISTINCT ON (song, artist)
       song, artist, song_id, title, levenshtein(texts[1], texts[2])::INT AS edits, log_rows
FROM renamed
WHERE edits <= 2
ORDER BY edits, title, song_id
