"""Structured Streaming versions of the change, delete and landing jobs."""
