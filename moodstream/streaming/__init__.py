"""Structured Streaming jobs and the idempotent tables they write."""
