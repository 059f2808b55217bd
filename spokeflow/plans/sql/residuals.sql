-- uses: baseline_predictions
SELECT ride_id, station_row, label, prediction, label - prediction AS residual,
       exp(prediction) - 1 AS predicted_seconds, duration - predicted_seconds AS error_seconds
FROM baseline_predictions
