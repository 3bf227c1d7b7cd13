"""Readers and writers: CSV and Parquet by path suffix, JSON records and
incremental ingest of delivered batch files."""
