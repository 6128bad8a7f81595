"""Structured Streaming jobs that update stored tables exactly once per batch."""
