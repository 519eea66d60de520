"""Structured Streaming versions of ingest and sessionization."""
