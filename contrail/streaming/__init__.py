"""Structured Streaming jobs over the leg message feed."""
