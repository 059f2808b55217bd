-- uses: baseline_predictions
SELECT row_number() OVER (ORDER BY start_ts, ride_id, station_row) - 1 AS position,
       ride_id, station_row, label - prediction AS residual
FROM baseline_predictions
