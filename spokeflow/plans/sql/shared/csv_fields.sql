SELECT file_name, line_no, line, is_header,
       list_transform(
           regexp_extract_all(
               CASE WHEN is_header THEN ltrim(line, chr(65279)) ELSE line END || ',',
               '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(
               CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
       ) AS fields
FROM (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM ride_lines
    WHERE trim(line, ' ') <> ''
)
