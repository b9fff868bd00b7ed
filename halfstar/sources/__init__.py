"""Readers and writers: Parquet tables, delimited text, zip archives and versioned output."""
