"""Inputs and outputs: Parquet tables, uploaded files, CSV files by path, the report store."""
