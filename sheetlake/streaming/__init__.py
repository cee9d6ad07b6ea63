"""Structured Streaming jobs over the upload feed and manifest submissions."""
