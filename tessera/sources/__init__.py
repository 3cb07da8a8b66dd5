"""Readers: parquet tables, delimited text files and uploaded text lines."""
