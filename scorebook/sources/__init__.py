"""Readers and writers: Parquet tables, JSON documents, ZIP archives, CSV and JDBC."""
