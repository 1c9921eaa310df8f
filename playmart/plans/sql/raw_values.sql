-- uses: raw_documents
-- A row per kept document and staging column: the value as loadable text, or why it is bad.
WITH event_columns (name, kind) AS (
    SELECT ['artist', 'auth', 'firstname', 'gender', 'iteminsession', 'lastname', 'length', 'level',
            'location', 'method', 'page', 'registration', 'sessionid', 'song', 'status', 'ts',
            'useragent', 'userid'],
           ['text', 'text', 'text', 'letter', 'int', 'text', 'seconds', 'text',
            'text', 'text', 'text', 'bigint', 'bigint', 'text', 'int', 'bigint',
            'text', 'text']
), song_columns (name, kind) AS (
    SELECT ['song_id', 'num_songs', 'title', 'artist_name', 'artist_latitude', 'year', 'duration',
            'artist_id', 'artist_longitude', 'artist_location'],
           ['text', 'int', 'text', 'text', 'measure', 'int', 'measure', 'text', 'measure', 'text']
), targets AS (
    SELECT 'events' AS source, path_no AS place, name[path_no] AS name, kind[path_no] AS kind,
           json_path[4:-3] AS json_key
    FROM event_columns, log_json_paths
    WHERE path_no BETWEEN 1 AND 18
    UNION ALL
    SELECT 'songs', generate_subscripts(name, 1), unnest(name), unnest(kind), unnest(name)
    FROM song_columns
), found AS (
    SELECT source, file_path, line_no, place, name, kind,
           json_type(document, '$."' || json_key || '"') AS found_type,
           json_extract_string(document, '$."' || json_key || '"') AS found_text,
           CASE WHEN found_text SIMILAR TO '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?'
                THEN try_cast(found_text AS DECIMAL(38, 12)) END AS number
    FROM raw_documents JOIN targets USING (source)
    WHERE reason IS NULL
)
SELECT source, file_path, line_no, place, name,
       CASE WHEN found_type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN NULL
            WHEN kind = 'text' AND length(found_text) <= 255 THEN found_text
            WHEN kind = 'letter' AND length(found_text) <= 1 THEN found_text
            WHEN kind = 'int' AND number % 1 = 0 THEN try_cast(number AS INT)::VARCHAR
            WHEN kind = 'bigint' AND number % 1 = 0 THEN try_cast(number AS BIGINT)::VARCHAR
            WHEN kind = 'seconds' THEN try_cast(number - number % 1 AS DECIMAL(18, 0))::VARCHAR
            WHEN kind = 'measure'
                THEN try_cast(number - number % 0.00001 AS DECIMAL(10, 5))::VARCHAR
       END AS value,
       CASE WHEN value IS NOT NULL OR coalesce(found_type, 'NULL') = 'NULL' THEN NULL
            WHEN kind IN ('text', 'letter') AND found_type NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
                THEN 'too_long'
            ELSE 'bad_value' END AS fault
FROM found
