"""Incremental jobs over streamed exports (Structured Streaming)."""
