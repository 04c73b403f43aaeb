"""Structured Streaming jobs over the review topics."""
