"""Statistical models trained on punch data. Training and scoring both run on Spark."""
