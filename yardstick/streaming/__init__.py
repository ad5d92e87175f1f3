"""Structured Streaming jobs over the scoring log and outcome log."""
