-- uses: timed_events
SELECT event_date,
       if(contains(useragent, '('),
          split_part(split_part(useragent[instr(useragent, '(') + 1:], ';', 1), ')', 1),
          'unknown') AS platform,
       count(*) AS requests, count(*) FILTER (is_error) AS errors, errors / requests AS error_rate,
       count(DISTINCT listener) AS users,
       count(DISTINCT listener) FILTER (is_error) AS users_with_errors
FROM timed_events
WHERE ts IS NOT NULL
GROUP BY 1, 2
