"""Machine learning models. Feature engineering and training run on Spark over all rows; scores are deterministic."""
