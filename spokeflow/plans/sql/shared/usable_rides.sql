-- uses: training_rides
SELECT *
FROM training_rides
WHERE start_ts IS NOT NULL AND start_lat IS NOT NULL AND start_lon IS NOT NULL
