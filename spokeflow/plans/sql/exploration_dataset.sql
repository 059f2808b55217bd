-- uses: open_station_rides positions
SELECT ride_id, a.station_row AS start_row, b.station_row AS end_row, duration, start_ts,
       start_station_id, end_station_id, member_type,
       a.lat AS start_lat, a.lon AS start_lon, b.lat AS end_lat, b.lon AS end_lon, a.capacity,
       CASE WHEN duration >= 0 THEN ln(1 + duration::DOUBLE) END AS label,
       (isodow(start_ts) - 1)::INT AS weekday, weekofyear(start_ts)::INT AS week,
       month(start_ts)::INT AS month, hour(start_ts)::INT AS hour, minute(start_ts)::INT AS minute,
       sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance
FROM open_station_rides
     LEFT JOIN positions a ON start_station_id = a.station_id
     LEFT JOIN positions b ON end_station_id = b.station_id
