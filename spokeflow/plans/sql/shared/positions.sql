SELECT station_row, station_id,
       CASE WHEN isfinite(lat) THEN lat END AS lat,
       CASE WHEN isfinite(lon) THEN lon END AS lon,
       n_bikes::BIGINT + n_empty_docks AS capacity
FROM stations
