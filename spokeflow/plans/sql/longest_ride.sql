-- uses: open_station_rides
SELECT max(duration) AS longest_seconds,
       sign(max(duration)) * ((abs(max(duration)::BIGINT) * 100 + 30) // 60) / 100
           AS longest_minutes,
       sign(max(duration)) * ((abs(max(duration)::BIGINT) * 100 + 1800) // 3600) / 100
           AS longest_hours
FROM open_station_rides
