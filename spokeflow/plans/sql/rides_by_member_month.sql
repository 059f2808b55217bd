-- uses: exploration_dataset
SELECT member_type, month, count(*) AS n_rides
FROM exploration_dataset
GROUP BY member_type, month
