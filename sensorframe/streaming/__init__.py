"""Continuous versions of the ingest and request-apply jobs (Structured Streaming)."""
