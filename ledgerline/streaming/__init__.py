"""Structured Streaming jobs that keep marts current as rows arrive."""
