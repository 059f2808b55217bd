-- uses: csv_headers csv_records
WITH layouts AS (
    SELECT file_name, coalesce(names, []) AS names,
           ['duration', 'start date', 'end date', 'start station number', 'start station',
            'end station number', 'end station', 'bike number', 'member type'] AS usual
    FROM (SELECT DISTINCT file_name FROM ride_lines) LEFT JOIN csv_headers USING (file_name)
)
SELECT file_name,
       len(layouts.names)::INT AS n_columns,
       (9 - len(list_intersect(layouts.names, usual)))::INT AS n_missing,
       (len(layouts.names) - len(list_intersect(layouts.names, usual)))::INT AS n_extra,
       layouts.names = usual AS is_standard,
       count(line_no) AS n_rows,
       count(*) FILTER (len(fields) < len(layouts.names)) AS n_short,
       count(*) FILTER (len(fields) > len(layouts.names)) AS n_long
FROM layouts LEFT JOIN csv_records USING (file_name)
GROUP BY file_name, layouts.names, usual
