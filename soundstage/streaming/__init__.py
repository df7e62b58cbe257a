"""Structured Streaming jobs over landed records."""
