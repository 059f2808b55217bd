WITH short_enough AS (SELECT * FROM rides WHERE duration <= 5400),
     long_enough AS (SELECT * FROM short_enough WHERE duration >= 180),
     known AS (SELECT * FROM long_enough WHERE member_type <> 'Unknown'),
     active AS (SELECT * FROM known WHERE start_station_id NOT IN (31008, 32034, 32051)),
     joined AS (SELECT * FROM active JOIN stations ON start_station_id = station_id),
     complete AS (
         SELECT * FROM joined WHERE start_ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
     )
SELECT *, n_rows - lag(n_rows) OVER (ORDER BY stage_no) AS n_change
FROM (
    SELECT 1 AS stage_no, 'loaded' AS stage, count(*) AS n_rows FROM rides
    UNION ALL SELECT 2, 'max_duration', count(*) FROM short_enough
    UNION ALL SELECT 3, 'min_duration', count(*) FROM long_enough
    UNION ALL SELECT 4, 'known_member', count(*) FROM known
    UNION ALL SELECT 5, 'active_station', count(*) FROM active
    UNION ALL SELECT 6, 'joined', count(*) FROM joined
    UNION ALL SELECT 7, 'usable', count(*) FROM complete
)
