"""Readers and writers: Parquet tables, header CSV, JSON lines and the text formats the jobs exchange."""
