"""``pyspark.ml`` estimators that train on distributed DataFrames."""
