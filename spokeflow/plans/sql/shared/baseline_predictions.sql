-- uses: usable_rides
SELECT *, avg(label) OVER (PARTITION BY member_type, hour(start_ts)) AS prediction
FROM usable_rides
