SELECT *
FROM rides
WHERE (start_station_id IN (31008, 32034, 32051)) IS NOT TRUE
  AND (end_station_id IN (31008, 32034, 32051)) IS NOT TRUE
