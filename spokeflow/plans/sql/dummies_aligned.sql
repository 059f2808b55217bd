-- uses: open_station_rides calendar_features
WITH history AS (
    SELECT member_type, hour_weekday, member_weekday
    FROM open_station_rides JOIN calendar_features USING (ride_id)
    WHERE start_ts IS NOT NULL AND duration BETWEEN 180 AND 5400
      AND member_type IS DISTINCT FROM 'Unknown'
), starts AS (
    SELECT DISTINCT start_id, member_type,
           hour(start_ts) || '_' || (isodow(start_ts) - 1) AS hour_weekday,
           member_type || '_' || (isodow(start_ts) - 1) AS member_weekday
    FROM ride_starts
), layout AS (
    SELECT category, level, row_number() OVER (ORDER BY category, level)::INT - 1 AS slot
    FROM (
        SELECT DISTINCT unnest([1, 2, 3]) AS category,
               unnest([member_type, hour_weekday, member_weekday]) AS level
        FROM history
    )
    WHERE level IS NOT NULL
)
SELECT start_id, (SELECT count(*)::INT FROM layout) AS n_slots,
       (SELECT slot FROM layout WHERE category = 1 AND level = member_type) AS member_slot,
       (SELECT slot FROM layout WHERE category = 2 AND level = hour_weekday) AS hour_weekday_slot,
       (SELECT slot FROM layout WHERE category = 3 AND level = member_weekday)
           AS member_weekday_slot
FROM starts
