"""Structured Streaming jobs over sales files as they arrive."""
