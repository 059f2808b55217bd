-- uses: stage_typed_rides
SELECT (SELECT count(*) FROM stage_typed_rides) AS n_loaded,
       (SELECT count(*) FROM stations) AS n_stations,
       count(*) AS n_rows,
       count(*) FILTER (member_type = 'Member') AS n_member,
       count(*) FILTER (member_type = 'Casual') AS n_casual,
       count(*) FILTER (member_type = 'Member' AND start_station_id = end_station_id)
           AS member_round_trips,
       count(*) FILTER (member_type = 'Casual' AND start_station_id = end_station_id)
           AS casual_round_trips,
       max(duration) AS longest_seconds,
       sign(max(duration)) * ((abs(max(duration)::BIGINT) * 100 + 30) // 60) / 100
           AS longest_minutes,
       sign(max(duration)) * ((abs(max(duration)::BIGINT) * 100 + 1800) // 3600) / 100
           AS longest_hours
FROM stage_typed_rides
     LEFT JOIN stations origin ON start_station_id = origin.station_id
     LEFT JOIN stations destination ON end_station_id = destination.station_id
WHERE (start_station_id IN (31008, 32034, 32051)) IS NOT TRUE
  AND (end_station_id IN (31008, 32034, 32051)) IS NOT TRUE
