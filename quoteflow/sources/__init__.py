"""Readers and writers at the edges: the message log, landed snapshots, the NDJSON
archive and the Bronze / Silver tables."""
