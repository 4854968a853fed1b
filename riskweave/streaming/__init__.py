"""Structured Streaming versions of the application jobs."""
