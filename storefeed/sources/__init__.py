"""Data sources: declared schemas, Parquet folders and SQL databases."""
