-- uses: open_station_rides
WITH RECURSIVE traffic AS (
    SELECT a, b, count(*) AS n
    FROM (
        SELECT start_station_id AS a, end_station_id AS b FROM open_station_rides
        UNION ALL
        SELECT end_station_id, start_station_id FROM open_station_rides
    )
    WHERE a <> b
    GROUP BY a, b
), totals AS (
    SELECT a AS station_id, sum(n)::BIGINT AS n_rides FROM traffic GROUP BY a
), links AS (
    SELECT a, b
    FROM traffic JOIN totals x ON a = x.station_id JOIN totals y ON b = y.station_id
    WHERE n >= 2 AND n * 100 >= least(x.n_rides, y.n_rides)
), reach AS (
    SELECT station_id, station_id AS other FROM totals
    UNION
    SELECT station_id, b FROM reach JOIN links ON other = a
)
SELECT station_id, n_rides, min(other) AS group_id, count(*) AS group_size
FROM totals JOIN reach USING (station_id)
GROUP BY station_id, n_rides
