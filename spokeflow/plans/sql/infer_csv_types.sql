-- uses: scan_csv
WITH cells AS (
    SELECT file_name, column_name, trim(cell, ' ') AS cell
    FROM scan_csv UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        duration, start_ts, end_ts, start_station, start_station_id, end_station_id, member_type))
)
SELECT file_name, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+'))
                 AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'integer'
            WHEN bool_and(regexp_full_match(
                    cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                THEN 'double'
            ELSE 'string'
       END AS inferred_type,
       count(cell) AS n_values,
       count(*) - count(cell) AS n_null
FROM cells
GROUP BY file_name, column_name
