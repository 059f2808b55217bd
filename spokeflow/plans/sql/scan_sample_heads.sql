-- uses: stage_typed_rides
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS row_no, line_no,
       duration, start_ts, end_ts, start_station, start_station_id, end_station_id, member_type
FROM stage_typed_rides
WHERE starts_with(file_name, 'sample_set')
QUALIFY row_no <= 300000
