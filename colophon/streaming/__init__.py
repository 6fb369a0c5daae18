"""Structured Streaming jobs. Batching, arrival order, duplicates and restarts never alter results."""
