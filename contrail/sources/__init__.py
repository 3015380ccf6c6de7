"""Readers and writers: Parquet tables, fixed-schema CSV and raw delivered lines."""
