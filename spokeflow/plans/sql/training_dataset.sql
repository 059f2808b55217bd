-- uses: training_rides
SELECT ride_id, station_row, member_type, label, start_lat, start_lon,
       sin(2 * pi() * (dayofweek(start_ts) + 1) / 7) AS sin_weekday,
       cos(2 * pi() * (dayofweek(start_ts) + 1) / 7) AS cos_weekday,
       sin(2 * pi() * weekofyear(start_ts) / 53) AS sin_week,
       cos(2 * pi() * weekofyear(start_ts) / 53) AS cos_week,
       sin(2 * pi() * (month(start_ts) - 1) / 12) AS sin_month,
       cos(2 * pi() * (month(start_ts) - 1) / 12) AS cos_month,
       sin(2 * pi() * minute(start_ts) / 60) AS sin_minute,
       cos(2 * pi() * minute(start_ts) / 60) AS cos_minute,
       sin(2 * pi() * hour(start_ts) / 24) AS sin_hour,
       cos(2 * pi() * hour(start_ts) / 24) AS cos_hour
FROM training_rides
