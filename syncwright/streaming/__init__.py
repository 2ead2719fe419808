"""Structured Streaming jobs over the change feed, the copy log and certificates."""
