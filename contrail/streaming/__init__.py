"""Structured Streaming jobs over flights files landing in a folder."""
