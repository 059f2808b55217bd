SELECT ride_id,
       CASE WHEN duration IS NULL THEN 'no_duration'
            WHEN duration > 5400 THEN 'too_long'
            WHEN duration < 180 THEN 'too_short'
            WHEN coalesce(member_type, 'Unknown') = 'Unknown' THEN 'unknown_member'
            WHEN start_station_id IS NULL THEN 'no_station'
            WHEN start_station_id IN (31008, 32034, 32051) THEN 'retired_station'
            WHEN NOT EXISTS (FROM stations WHERE station_id = start_station_id)
                THEN 'unlisted_station'
            WHEN NOT EXISTS (
                FROM stations
                WHERE station_id = start_station_id AND isfinite(lat) AND isfinite(lon)
            ) THEN 'no_position'
            WHEN start_ts IS NULL THEN 'no_start_time'
       END AS reason,
       duration, start_station_id, member_type
FROM rides
WHERE reason IS NOT NULL
