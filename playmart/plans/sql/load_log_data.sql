-- uses: stream_load_events
SELECT * EXCLUDE (file_path, line_no) FROM stream_load_events
