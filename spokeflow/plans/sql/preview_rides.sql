-- uses: positions
SELECT row_number() OVER (ORDER BY ride_id, station_row)::INT AS position, ride_id, station_row,
       duration, start_ts, start_station_id, member_type, lat AS start_lat, lon AS start_lon
FROM rides JOIN positions ON start_station_id = station_id
QUALIFY position <= 5
