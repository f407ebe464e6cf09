"""Structured Streaming jobs that incrementally update tables as ratings, tags, files and answers arrive."""
