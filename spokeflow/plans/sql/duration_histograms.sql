-- uses: duration_measures
WITH points AS (
    SELECT measure, amount AS x FROM duration_measures WHERE amount IS NOT NULL
), ranges AS (
    SELECT measure, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS margin,
           min(x) - margin AS lo, max(x) + margin AS hi
    FROM points
    GROUP BY measure
), bins AS (
    SELECT measure, bin::INT AS bin, lo + bin * ((hi - lo) / 50) AS bin_low,
           CASE WHEN bin = 49 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 50) END AS bin_high
    FROM (SELECT *, unnest(range(50)) AS bin FROM ranges)
)
SELECT bins.*, count(x) AS n_rides
FROM bins LEFT JOIN points
     ON bins.measure = points.measure AND x >= bin_low AND (x < bin_high OR bin = 49)
GROUP BY ALL
