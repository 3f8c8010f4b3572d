"""Parquet storage layouts for large tables that limit the cost of an update or join to the data it touches."""
