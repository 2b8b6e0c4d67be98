"""Structured Streaming over the broker feed: ingestion, hot views, stream dedup and alerts."""
