"""Readers and writers: Parquet tables, CSV files, JDBC databases, shared folders."""
