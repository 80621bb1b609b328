"""Structured Streaming jobs over raw delivery files landing in a folder."""
