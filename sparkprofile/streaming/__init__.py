"""Incremental versions of the profiles over arriving files (Structured Streaming)."""
