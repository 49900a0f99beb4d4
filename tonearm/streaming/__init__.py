"""Structured Streaming jobs that keep catalogue results up to date."""
