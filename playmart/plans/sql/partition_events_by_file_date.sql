-- uses: loaded_documents
SELECT pieces[1] AS event_year, pieces[2] AS event_month, pieces[3] AS event_day,
       CASE WHEN array_to_string(pieces, '-') SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
            THEN try_cast(array_to_string(pieces, '-') AS DATE)
                 - epoch_ms(fields['ts']::BIGINT)::DATE END::INT AS days_late,
       count(*) AS event_count
FROM loaded_documents
WHERE source = 'events'
GROUP BY ALL
