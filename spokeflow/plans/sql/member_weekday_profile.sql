-- uses: training_rides
SELECT member_type, (isodow(start_ts) - 1)::INT AS weekday, count(*) AS n_rides,
       avg(label) AS mean_label
FROM training_rides
GROUP BY ALL
