WITH joined AS (SELECT * FROM rides LEFT JOIN stations ON start_station_id = station_id)
SELECT 'duration' AS column_name, count(*) AS n_rows, count(*) - count(duration) AS n_null,
       0 AS n_nan
FROM joined
UNION ALL SELECT 'start_ts', count(*), count(*) - count(start_ts), 0 FROM joined
UNION ALL SELECT 'end_ts', count(*), count(*) - count(end_ts), 0 FROM joined
UNION ALL SELECT 'start_station_id', count(*), count(*) - count(start_station_id), 0 FROM joined
UNION ALL SELECT 'start_station', count(*), count(*) - count(start_station), 0 FROM joined
UNION ALL SELECT 'end_station_id', count(*), count(*) - count(end_station_id), 0 FROM joined
UNION ALL SELECT 'end_station', count(*), count(*) - count(end_station), 0 FROM joined
UNION ALL SELECT 'bike_number', count(*), count(*) - count(bike_number), 0 FROM joined
UNION ALL SELECT 'member_type', count(*), count(*) - count(member_type), 0 FROM joined
UNION ALL SELECT 'lat', count(*), count(*) - count(lat), count(*) FILTER (isnan(lat)) FROM joined
UNION ALL SELECT 'lon', count(*), count(*) - count(lon), count(*) FILTER (isnan(lon)) FROM joined
UNION ALL SELECT 'n_bikes', count(*), count(*) - count(n_bikes), 0 FROM joined
UNION ALL SELECT 'n_empty_docks', count(*), count(*) - count(n_empty_docks), 0 FROM joined
