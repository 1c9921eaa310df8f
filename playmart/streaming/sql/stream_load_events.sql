-- uses: loaded_documents
SELECT file_path, line_no,
       fields['artist'] AS artist, fields['auth'] AS auth, fields['firstname'] AS firstname,
       fields['gender'] AS gender, fields['iteminsession']::INT AS iteminsession,
       fields['lastname'] AS lastname, fields['length']::DECIMAL(18, 0) AS length,
       fields['level'] AS level, fields['location'] AS location, fields['method'] AS method,
       fields['page'] AS page, fields['registration']::BIGINT AS registration,
       fields['sessionid']::BIGINT AS sessionid, fields['song'] AS song,
       fields['status']::INT AS status, fields['ts']::BIGINT AS ts,
       fields['useragent'] AS useragent, fields['userid'] AS userid
FROM loaded_documents
WHERE source = 'events'
