-- uses: unmatched_songs
SELECT song, artist, min(song_id) AS song_id, count(DISTINCT song_id) AS candidate_ids, log_rows
FROM unmatched_songs JOIN song_data
  ON [trim(regexp_replace(lower(nfc_normalize(t)), '[ \t\n\r]+', ' ', 'g'), ' ')
      FOR t IN [song, artist]]
   = [trim(regexp_replace(lower(nfc_normalize(t)), '[ \t\n\r]+', ' ', 'g'), ' ')
      FOR t IN [title, artist_name]]
WHERE song_id IS NOT NULL
GROUP BY song, artist, log_rows
