-- uses: csv_records
SELECT file_name, line_no,
       fields[list_position(names, 'duration')] AS duration,
       fields[list_position(names, 'start date')] AS start_ts,
       fields[list_position(names, 'end date')] AS end_ts,
       fields[list_position(names, 'start station number')] AS start_station_id,
       fields[list_position(names, 'start station')] AS start_station,
       fields[list_position(names, 'end station number')] AS end_station_id,
       fields[list_position(names, 'end station')] AS end_station,
       fields[list_position(names, 'bike number')] AS bike_number,
       fields[list_position(names, 'member type')] AS member_type
FROM csv_records
