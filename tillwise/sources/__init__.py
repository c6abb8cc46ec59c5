"""I/O for Parquet tables, CSV files, published tables and scratch storage."""
