SELECT ride_id, duration, date_trunc('second', start_ts) AS start_ts,
       date_trunc('second', end_ts) AS end_ts,
       start_station_id, nullif(start_station, '') AS start_station,
       end_station_id, nullif(end_station, '') AS end_station,
       nullif(bike_number, '') AS bike_number, nullif(member_type, '') AS member_type
FROM rides
