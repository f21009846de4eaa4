"""Structured Streaming jobs over arriving files, lines and map requests."""
