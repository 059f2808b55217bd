-- uses: csv_fields csv_headers
SELECT file_name, line_no, line, fields, names
FROM csv_fields JOIN csv_headers USING (file_name)
WHERE NOT is_header
