"""Readers and writers for Parquet tables, line-delimited files, text formats and versioned tables."""
