-- uses: scan_csv
WITH texts AS (
    SELECT *, '^ *([+-]?[0-9]+)(\.0)? *$' AS whole_number,
           ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *' AS wall_clock,
           list_count([duration, start_ts, end_ts, start_station_id, end_station_id]) AS n_texts
    FROM scan_csv
), typed AS (
    SELECT file_name, line_no,
           try_cast(regexp_extract(duration, whole_number, 1) AS INT) AS duration,
           CASE WHEN regexp_full_match(start_ts, wall_clock) AND trim(start_ts) >= '0001'
                THEN try_cast(trim(start_ts) AS TIMESTAMP) END AS start_ts,
           CASE WHEN regexp_full_match(end_ts, wall_clock) AND trim(end_ts) >= '0001'
                THEN try_cast(trim(end_ts) AS TIMESTAMP) END AS end_ts,
           try_cast(regexp_extract(start_station_id, whole_number, 1) AS BIGINT)
               AS start_station_id,
           start_station,
           try_cast(regexp_extract(end_station_id, whole_number, 1) AS BIGINT) AS end_station_id,
           end_station, bike_number, member_type, n_texts
    FROM texts
)
SELECT * EXCLUDE (n_texts),
       (n_texts - list_count([duration, start_station_id, end_station_id])
                - list_count([start_ts, end_ts]))::INT AS n_malformed
FROM typed
