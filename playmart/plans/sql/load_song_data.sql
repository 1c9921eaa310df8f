-- uses: loaded_song_files
SELECT * EXCLUDE (file_path, modified_at) FROM loaded_song_files
