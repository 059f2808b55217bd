-- uses: duration_measures
WITH points AS (
    SELECT measure, distance AS x, amount AS y FROM duration_measures
), ranged AS (
    SELECT *, min(x) OVER grid AS x_lo, max(x) OVER grid AS x_hi,
           min(y) OVER grid AS y_lo, max(y) OVER grid AS y_hi
    FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW grid AS (PARTITION BY measure)
), passed AS (
    SELECT measure,
           list_filter(
               [if(x_lo = x_hi, x_lo - 0.5 + i * ((x_hi + 0.5 - (x_lo - 0.5)) / 50),
                   x_lo + i * ((x_hi - x_lo) / 50)) FOR i IN range(50)],
               lambda edge: edge <= x) AS x_edges,
           list_filter(
               [if(y_lo = y_hi, y_lo - 0.5 + i * ((y_hi + 0.5 - (y_lo - 0.5)) / 50),
                   y_lo + i * ((y_hi - y_lo) / 50)) FOR i IN range(50)],
               lambda edge: edge <= y) AS y_edges
    FROM ranged
)
SELECT measure, (len(x_edges) - 1)::INT AS x_bin, (len(y_edges) - 1)::INT AS y_bin,
       x_edges[-1] AS x_low, y_edges[-1] AS y_low, count(*) AS n_rides
FROM passed
GROUP BY ALL
