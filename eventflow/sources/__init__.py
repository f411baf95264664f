"""Sources: parquet tables, text lines, delimited files, topics and change feeds."""
