-- uses: exploration_dataset
SELECT member_type,
       row_number() OVER (
           PARTITION BY member_type ORDER BY count(*) DESC, start_station_id, end_station_id
       )::INT AS route_rank,
       start_station_id, end_station_id, count(*) AS n_rides,
       avg(start_lat) AS start_lat, avg(start_lon) AS start_lon,
       avg(end_lat) AS end_lat, avg(end_lon) AS end_lon, avg(duration) AS mean_duration
FROM exploration_dataset
WHERE member_type IN ('Member', 'Casual') AND distance IS NOT NULL
GROUP BY member_type, start_station_id, end_station_id
QUALIFY route_rank <= 100
