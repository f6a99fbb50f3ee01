"""Readers and writers: Parquet datasets, catalog tables, delimited text and HTML tables."""
