"""Structured Streaming jobs over the crawler message stream."""
