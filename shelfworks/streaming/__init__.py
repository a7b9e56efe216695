"""Structured Streaming jobs that incrementally update stock, ratings and request metrics."""
