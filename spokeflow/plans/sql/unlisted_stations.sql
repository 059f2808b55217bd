SELECT station_id,
       count(*) FILTER (start_station_id = station_id) AS n_starts,
       count(*) FILTER (end_station_id = station_id) AS n_ends,
       min(start_ts) AS first_used, max(start_ts) AS last_used,
       station_id IN (31008, 32034, 32051) AS is_retired
FROM (
    SELECT start_station_id AS station_id FROM rides
    UNION SELECT end_station_id FROM rides
    EXCEPT SELECT station_id FROM stations
) JOIN rides ON station_id IN (start_station_id, end_station_id)
GROUP BY station_id
