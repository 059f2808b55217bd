-- uses: csv_fields
SELECT file_name,
       list_transform(fields, lambda field: translate(
           trim(ltrim(coalesce(field, ''), chr(65279)), ' '),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS names
FROM csv_fields
WHERE is_header
