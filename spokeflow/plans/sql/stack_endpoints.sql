-- uses: comparison_rides
SELECT ride_id, start_row, end_row, 'start' AS role, start_lon AS lon, start_lat AS lat
FROM comparison_rides
UNION ALL
SELECT ride_id, start_row, end_row, 'end', end_lon, end_lat
FROM comparison_rides
