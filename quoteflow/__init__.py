"""quoteflow: price-tick ingestion and analytics on Spark.

Quote snapshots become deterministically keyed price events, a message log is
drained in scheduled runs, raw batches are archived as NDJSON, events are loaded
idempotently into a raw Bronze table and a typed, one-row-per-key Silver table,
data quality is gated, and latest-price, trend and range reads are served.
The same DataFrame transforms serve batch jobs and Structured Streaming runs.
"""

__version__ = "0.1.0"
