"""Readers and writers: Parquet tables, delimited text, landed JSON payloads."""
