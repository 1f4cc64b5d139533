"""Readers and writers: the given tables, delivered CSV files, Parquet and CSV sinks."""
