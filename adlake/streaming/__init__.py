"""Structured Streaming jobs over landed files, taken in landing order."""
