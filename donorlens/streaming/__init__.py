"""Structured Streaming jobs over arriving filing files."""
