"""Machine learning on ownership data, using DataFrames for feature engineering and Spark MLlib for training."""
