"""Structured Streaming jobs over certificates as they arrive."""
