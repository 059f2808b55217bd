SELECT ride_id, (isodow(start_ts) - 1)::INT AS weekday,
       (dayofweek(start_ts) + 1)::INT AS weekday_from_sunday,
       weekofyear(start_ts)::INT AS week, month(start_ts)::INT AS month,
       hour(start_ts)::INT AS hour, minute(start_ts)::INT AS minute,
       hour(start_ts) || '_' || (isodow(start_ts) - 1) AS hour_weekday,
       member_type || '_' || (isodow(start_ts) - 1) AS member_weekday
FROM rides
