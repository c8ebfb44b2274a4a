"""Structured Streaming jobs over arriving trip rows."""
