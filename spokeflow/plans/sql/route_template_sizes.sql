-- uses: ride_points zscore_rides
WITH points AS (
    SELECT p.member_type, p.start_station_id, p.end_station_id, z.*
    FROM ride_points p JOIN zscore_rides z USING (ride_id, start_row, end_row)
), routes AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, start_station_id, end_station_id)::INT - 1
               AS template,
           start_station_id, end_station_id,
           [avg(z_start_lat), avg(z_start_lon), avg(z_end_lat), avg(z_end_lon), avg(z_duration)]
               AS centre
    FROM points
    GROUP BY start_station_id, end_station_id
    QUALIFY template < 100
), matched AS (
    SELECT member_type, ride_id, list_position(distances, list_min(distances)) - 1 AS template
    FROM (
        SELECT *, [list_distance(centre,
                                 [z_start_lat, z_start_lon, z_end_lat, z_end_lon, z_duration])
                   FOR centre IN centres] AS distances
        FROM (SELECT *, (SELECT list(centre ORDER BY template) FROM routes) AS centres FROM points)
    )
)
SELECT template, start_station_id, end_station_id, count(ride_id) AS n_rides,
       count(*) FILTER (member_type = 'Member') AS n_member,
       count(*) FILTER (member_type = 'Casual') AS n_casual,
       row_number() OVER (ORDER BY count(ride_id) DESC, template)::INT AS size_rank
FROM routes LEFT JOIN matched USING (template)
GROUP BY template, start_station_id, end_station_id
