"""Readers and writers: Parquet stores, uploaded files, CSV output and SQL databases."""
