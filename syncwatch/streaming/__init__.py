"""Structured Streaming jobs over landed snapshot objects."""
