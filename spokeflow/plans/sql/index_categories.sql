-- uses: usable_rides calendar_features
SELECT ride_id, station_row, member_type, hour_weekday, member_weekday,
       dense_rank() OVER (ORDER BY n_member DESC, member_type)::INT - 1 AS member_index,
       dense_rank() OVER (ORDER BY n_hour DESC, hour_weekday)::INT - 1 AS hour_weekday_index,
       dense_rank() OVER (ORDER BY n_day DESC, member_weekday)::INT - 1 AS member_weekday_index
FROM (
    SELECT *, count(*) OVER (PARTITION BY member_type) AS n_member,
           count(*) OVER (PARTITION BY hour_weekday) AS n_hour,
           count(*) OVER (PARTITION BY member_weekday) AS n_day
    FROM usable_rides JOIN calendar_features USING (ride_id)
)
