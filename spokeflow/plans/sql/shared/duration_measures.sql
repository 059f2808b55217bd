-- uses: exploration_dataset
SELECT 'duration' AS measure, duration::DOUBLE AS amount, distance FROM exploration_dataset
UNION ALL
SELECT 'label', label, distance FROM exploration_dataset
