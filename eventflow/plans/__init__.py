"""Queries over the event tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

Most queries have a reference statement in SQL beside them (``*_SQL``), written
for DuckDB over the same tables, which the tests compare against.
"""
