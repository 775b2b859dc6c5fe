"""Table sinks for the Spark catalog, Parquet folders and SQL databases."""
