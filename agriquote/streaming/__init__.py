"""Continuous ingestion of landed quote files with Structured Streaming."""
