-- uses: baseline_predictions
SELECT member_type, count(*) AS n_rows, sqrt(avg((label - prediction) ** 2)) AS rmse_log,
       sqrt(avg((exp(label) - exp(prediction)) ** 2)) AS rmse_seconds,
       round(rmse_seconds / 60, 2) AS rmse_minutes
FROM baseline_predictions
GROUP BY ROLLUP (member_type)
