"""eventflow: event analytics on Spark DataFrames and Structured Streaming.

Clickstream page views and unique visitors over windows, top-N rankings,
window/interval/as-of joins, payment reconciliation, deduplication, late-data
handling, keyed running state, event-pattern detection, JSON and change-data
ingest, and delivery to files, topics and external stores.

Every operator is a plain function from DataFrames to a DataFrame built on
Spark SQL expressions, so Catalyst plans, prunes and pushes filters as usual.
"""

__version__ = "0.1.0"
