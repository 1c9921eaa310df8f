-- uses: loaded_song_files
WITH stored AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
    FROM song_data
    WHERE song_id IS NOT NULL
    ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST,
             artist_id DESC NULLS LAST
), arrived AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
    FROM loaded_song_files
    WHERE song_id IS NOT NULL
    ORDER BY modified_at DESC, file_path DESC
), changed AS (FROM arrived EXCEPT FROM stored)
SELECT *, if(song_id IN (SELECT song_id FROM stored), 'updated', 'inserted') AS change FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (song_id)
