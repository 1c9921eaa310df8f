-- uses: timed_events
SELECT t::DATE AS start_time, hour(t)::INT AS hour, day(t)::INT AS day, week(t)::INT AS week,
       month(t)::INT AS month, year(t)::INT AS year, dayofweek(t)::INT AS weekday
FROM (SELECT whole_second AS t FROM timed_events)
