"""Structured Streaming jobs that keep reports and the line fact current."""
