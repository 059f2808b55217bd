-- uses: training_dataset
SELECT * FROM training_dataset
