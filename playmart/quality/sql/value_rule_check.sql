WITH verdicts (table_name, rule, holds) AS (
    SELECT 'log_data', * FROM (UNPIVOT (
        SELECT level IN ('free', 'paid') AS known_plan,
               status >= 100 AND status < 600 AS http_status,
               iteminsession >= 0 AS item_not_negative,
               length > 0 AS length_positive,
               abs(ts::HUGEINT) < 9000000000000000 AS time_on_calendar,
               ts >= registration AS after_sign_up,
               (userid = '') <> (auth = 'Logged In') AS user_matches_auth,
               CASE WHEN page = 'NextSong' THEN song IS NOT NULL AND artist IS NOT NULL END
                   AS request_names_song
        FROM log_data) ON COLUMNS(*))
    UNION ALL
    SELECT 'song_data', * FROM (UNPIVOT (
        SELECT num_songs = 1 AS one_song,
               title <> '' AS title_not_empty,
               artist_name <> '' AS artist_not_empty,
               duration > 0 AS duration_positive,
               year = 0 OR year BETWEEN 1860 AND 2100 AS year_unknown_or_plausible,
               abs(artist_latitude) <= 90 AS latitude_on_earth,
               abs(artist_longitude) <= 180 AS longitude_on_earth,
               (artist_latitude IS NULL) = (artist_longitude IS NULL) AS both_coordinates_or_none
        FROM song_data) ON COLUMNS(*))
), rules (table_name, rule) AS (
    SELECT 'log_data', unnest(['known_plan', 'http_status', 'item_not_negative', 'length_positive',
                               'time_on_calendar', 'after_sign_up', 'user_matches_auth',
                               'request_names_song'])
    UNION ALL
    SELECT 'song_data', unnest(['one_song', 'title_not_empty', 'artist_not_empty',
                                'duration_positive', 'year_unknown_or_plausible',
                                'latitude_on_earth', 'longitude_on_earth',
                                'both_coordinates_or_none'])
)
SELECT table_name, rule, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS broken_rows,
       100 * broken_rows <= checked_rows AS passed
FROM rules LEFT JOIN verdicts USING (table_name, rule)
GROUP BY table_name, rule
