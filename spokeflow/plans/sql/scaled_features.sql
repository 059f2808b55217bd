-- uses: training_dataset one_hot_member
WITH numbers AS (
    SELECT ride_id, station_row, COLUMNS('^(start|sin|cos)_'), slot,
           count(*) OVER () AS n, count(*) OVER (PARTITION BY slot) / count(*) OVER () AS share
    FROM training_dataset JOIN one_hot_member USING (ride_id, station_row)
)
SELECT ride_id, station_row,
       CASE WHEN stddev_samp(COLUMNS('^(start|sin|cos)_')) OVER () > 1e-14
            THEN COLUMNS('^(start|sin|cos)_') / stddev_samp(COLUMNS('^(start|sin|cos)_')) OVER ()
            ELSE 0 END,
       slot AS member_slot,
       CASE WHEN slot IS NOT NULL THEN 1 / sqrt(share * (1 - share) * n / (n - 1)) END
           AS member_value
FROM numbers
