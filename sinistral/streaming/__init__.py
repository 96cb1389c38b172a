"""Incremental ingest: a Structured Streaming member ingest and a redelivery merge table."""
