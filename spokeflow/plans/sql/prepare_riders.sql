-- uses: comparison_rides calendar_features
WITH complete AS (
    SELECT comparison_rides.*, hour_weekday, member_weekday
    FROM comparison_rides JOIN calendar_features USING (ride_id)
    WHERE start_ts IS NOT NULL AND start_lat IS NOT NULL AND start_lon IS NOT NULL
), layout AS (
    SELECT category, level, row_number() OVER (ORDER BY category, level)::INT - 1 AS slot
    FROM (
        SELECT DISTINCT unnest([1, 2, 3]) AS category,
               unnest([member_type, hour_weekday, member_weekday]) AS level
        FROM complete
    )
    WHERE level IS NOT NULL
)
SELECT ride_id, start_row, end_row, start_lat, start_lon,
       sin(2 * pi() * (isodow(start_ts) - 1) / 7) AS sin_weekday,
       cos(2 * pi() * (isodow(start_ts) - 1) / 7) AS cos_weekday,
       sin(2 * pi() * weekofyear(start_ts) / 53) AS sin_week,
       cos(2 * pi() * weekofyear(start_ts) / 53) AS cos_week,
       sin(2 * pi() * (month(start_ts) - 1) / 12) AS sin_month,
       cos(2 * pi() * (month(start_ts) - 1) / 12) AS cos_month,
       sin(2 * pi() * minute(start_ts) / 60) AS sin_minute,
       cos(2 * pi() * minute(start_ts) / 60) AS cos_minute,
       sin(2 * pi() * hour(start_ts) / 24) AS sin_hour,
       cos(2 * pi() * hour(start_ts) / 24) AS cos_hour,
       (SELECT count(*)::INT + 12 FROM layout) AS n_features,
       (SELECT slot + 12 FROM layout WHERE category = 1 AND level = member_type) AS member_slot,
       (SELECT slot + 12 FROM layout WHERE category = 2 AND level = hour_weekday)
           AS hour_weekday_slot,
       (SELECT slot + 12 FROM layout WHERE category = 3 AND level = member_weekday)
           AS member_weekday_slot
FROM complete
