-- uses: open_station_rides
SELECT date_trunc('month', start_ts)::DATE AS month_start, member_type, count(*) AS n_rides,
       count(*) FILTER (start_station_id = end_station_id) AS n_round_trips,
       max(duration) AS longest_seconds, avg(duration) AS mean_seconds
FROM open_station_rides
WHERE start_ts IS NOT NULL
GROUP BY ALL
