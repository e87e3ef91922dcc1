"""Structured Streaming jobs that keep customer measures and counts current."""
