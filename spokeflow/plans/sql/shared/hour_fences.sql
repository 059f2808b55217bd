-- uses: exploration_dataset
SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
FROM (
    SELECT *, quantile_cont(label, 0.25) OVER box AS q1, median(label) OVER box AS median,
           quantile_cont(label, 0.75) OVER box AS q3
    FROM exploration_dataset
    WHERE hour IS NOT NULL AND label IS NOT NULL
    WINDOW box AS (PARTITION BY hour)
)
