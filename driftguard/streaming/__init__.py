"""Structured Streaming jobs over arriving landed loads."""
