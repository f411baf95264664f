"""Sinks: keyed upsert logs, rolling text files, topics, databases, key-value stores and search indexes."""
