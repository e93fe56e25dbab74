"""Export readers and Parquet table storage."""
