-- uses: hour_fences
SELECT hour, count(*) AS n_rides, q1, median, q3,
       min(label) FILTER (label >= fence_low) AS whisker_low,
       max(label) FILTER (label <= fence_high) AS whisker_high,
       count(*) FILTER (label NOT BETWEEN fence_low AND fence_high) AS n_outliers
FROM hour_fences
GROUP BY ALL
