-- uses: stage_typed_rides
SELECT file_name, line_no, n_malformed, line
FROM stage_typed_rides JOIN ride_lines USING (file_name, line_no)
WHERE n_malformed > 0
