-- uses: exploration_dataset
SELECT start_station_id, count(*) AS n_rides,
       count(*) FILTER (start_station_id = end_station_id) AS n_round_trips,
       median(duration::DOUBLE) AS median_duration, avg(distance) AS mean_distance
FROM exploration_dataset
WHERE start_station_id IS NOT NULL
GROUP BY start_station_id
