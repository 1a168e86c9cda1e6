"""Readers and writers for Parquet directories, catalog and database tables, and CSV feeds."""
