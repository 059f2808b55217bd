"""Duration models, hyperparameter tuning, and ride clustering."""
