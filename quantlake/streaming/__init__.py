"""Structured Streaming jobs: landing, bars, latest close, counts and features from a tick stream."""
