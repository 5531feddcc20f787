"""Structured Streaming jobs over the vendor delivery feed."""
