"""Structured Streaming forms of the jobs: the same transformations over ``readStream``."""
