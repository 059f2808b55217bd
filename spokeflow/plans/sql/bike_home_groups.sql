-- uses: cut_off_station_groups
SELECT bike_number, sum(n)::BIGINT AS n_rides, count(*) AS n_groups,
       first(group_id ORDER BY n DESC, group_id) AS home_group_id,
       max(n) AS n_home_rides, max(n) / sum(n) AS home_share
FROM (
    SELECT bike_number, group_id, count(*) AS n
    FROM rides JOIN cut_off_station_groups ON start_station_id = station_id
    WHERE bike_number IS NOT NULL
    GROUP BY bike_number, group_id
)
GROUP BY bike_number
