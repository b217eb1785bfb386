"""Incremental loaders built on Structured Streaming."""
