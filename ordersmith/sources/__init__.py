"""Readers and writers: Parquet tables, landed CSV files and CSV outputs."""
