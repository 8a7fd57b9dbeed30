"""Structured Streaming jobs: the scheduled loader, per-minute sampling, the latest-price
table and the snapshot publisher."""
