"""Structured Streaming jobs over the detection stream."""
