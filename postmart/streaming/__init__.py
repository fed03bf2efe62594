"""Structured Streaming jobs over search runs and landing files."""
