-- uses: ride_points
SELECT 'start_lat' AS column_name, count(*) AS n_points, avg(start_lat) AS mean,
       stddev_pop(start_lat) AS std
FROM ride_points
UNION ALL SELECT 'start_lon', count(*), avg(start_lon), stddev_pop(start_lon) FROM ride_points
UNION ALL SELECT 'end_lat', count(*), avg(end_lat), stddev_pop(end_lat) FROM ride_points
UNION ALL SELECT 'end_lon', count(*), avg(end_lon), stddev_pop(end_lon) FROM ride_points
UNION ALL SELECT 'duration', count(*), avg(duration), stddev_pop(duration) FROM ride_points
