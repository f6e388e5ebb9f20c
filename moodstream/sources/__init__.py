"""Readers for message topics and archive exports."""
