-- uses: exploration_dataset
SELECT *
FROM exploration_dataset
WHERE duration BETWEEN 180 AND 5400 AND member_type IS DISTINCT FROM 'Unknown'
