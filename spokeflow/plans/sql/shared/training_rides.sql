-- uses: positions
SELECT ride_id, station_row, duration, start_ts, member_type, ln(1 + duration::DOUBLE) AS label,
       lat AS start_lat, lon AS start_lon
FROM rides JOIN positions ON start_station_id = station_id
WHERE duration BETWEEN 180 AND 5400
  AND member_type <> 'Unknown'
  AND start_station_id NOT IN (31008, 32034, 32051)
