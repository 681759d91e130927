"""Incremental ingestion of the landing zone with Structured Streaming."""
