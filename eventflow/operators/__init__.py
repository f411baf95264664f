"""Operators: ordered sequences, windows, rankings, joins, patterns and keyed state."""
