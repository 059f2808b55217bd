-- uses: exploration_dataset
SELECT * FROM exploration_dataset WHERE distance IS NOT NULL AND duration IS NOT NULL
