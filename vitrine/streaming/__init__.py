"""Structured Streaming jobs over the purchase feed and uploaded files."""
