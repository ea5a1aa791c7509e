"""Structured Streaming versions of the jobs over files that keep arriving."""
