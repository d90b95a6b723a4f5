"""Structured Streaming jobs over feed responses and delivered articles."""
