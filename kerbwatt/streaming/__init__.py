"""Structured Streaming jobs that update tables as files, page fetches and metrics arrive."""
