"""Data sources and sinks: delimited files, Parquet extracts, databases and scratch storage."""
