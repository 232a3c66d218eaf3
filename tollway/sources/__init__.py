"""Readers and writers: Parquet tables, headerless CSV, the raw text feed, text sinks."""
