-- uses: loaded_documents
SELECT file_path, modified_at,
       fields['song_id'] AS song_id, fields['num_songs']::INT AS num_songs,
       fields['title'] AS title, fields['artist_name'] AS artist_name,
       fields['artist_latitude']::DECIMAL(10, 5) AS artist_latitude, fields['year']::INT AS year,
       fields['duration']::DECIMAL(10, 5) AS duration, fields['artist_id'] AS artist_id,
       fields['artist_longitude']::DECIMAL(10, 5) AS artist_longitude,
       fields['artist_location'] AS artist_location
FROM loaded_documents JOIN song_files USING (file_path)
WHERE source = 'songs'
