-- uses: csv_headers csv_records
SELECT column_name,
       count(DISTINCT file_name) AS n_files,
       count(fields[list_position(names, column_name)]) AS n_values,
       (SELECT count(*) FROM csv_records) - n_values AS n_null
FROM (SELECT DISTINCT file_name, unnest(names) AS column_name FROM csv_headers)
     LEFT JOIN csv_records USING (file_name)
WHERE column_name <> ''
GROUP BY column_name
