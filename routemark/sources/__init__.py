"""Readers and writers: Parquet snapshots, text dumps, update scripts and SQL databases."""
