"""Structured Streaming jobs over the change feeds and export files."""
