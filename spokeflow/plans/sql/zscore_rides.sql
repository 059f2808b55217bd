-- uses: ride_points
SELECT ride_id, start_row, end_row,
       coalesce((start_lat - avg(start_lat) OVER ()) / nullif(stddev_pop(start_lat) OVER (), 0), 0)
           AS z_start_lat,
       coalesce((start_lon - avg(start_lon) OVER ()) / nullif(stddev_pop(start_lon) OVER (), 0), 0)
           AS z_start_lon,
       coalesce((end_lat - avg(end_lat) OVER ()) / nullif(stddev_pop(end_lat) OVER (), 0), 0)
           AS z_end_lat,
       coalesce((end_lon - avg(end_lon) OVER ()) / nullif(stddev_pop(end_lon) OVER (), 0), 0)
           AS z_end_lon,
       coalesce((duration - avg(duration) OVER ()) / nullif(stddev_pop(duration) OVER (), 0), 0)
           AS z_duration
FROM ride_points
