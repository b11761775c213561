"""Readers for dated CSV files, uploaded objects, Parquet tables and the results queue."""
