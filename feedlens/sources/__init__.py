"""Readers and writers: Parquet tables, text files, message brokers, databases and the catalog."""
