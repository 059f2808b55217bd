-- uses: exploration_dataset
SELECT member_type, count(ride_id) AS n_rides,
       count(*) FILTER (start_station_id = end_station_id) AS n_round_trips,
       n_round_trips / nullif(n_rides, 0) AS round_trip_share
FROM (VALUES ('Member'), ('Casual')) segments (member_type)
     LEFT JOIN exploration_dataset USING (member_type)
GROUP BY member_type
