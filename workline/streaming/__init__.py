"""Structured Streaming jobs over the change-request feeds."""
