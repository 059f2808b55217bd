-- uses: exploration_dataset
SELECT start_station_id,
       first(start_lat ORDER BY ride_id, start_row) FILTER (start_lat IS NOT NULL) AS start_lat,
       first(start_lon ORDER BY ride_id, start_row) FILTER (start_lon IS NOT NULL) AS start_lon
FROM exploration_dataset
WHERE start_station_id IS NOT NULL
GROUP BY start_station_id
