"""Operators for preparing language-model training text: counting, filtering, deduplicating, mixing, packing, scoring."""
