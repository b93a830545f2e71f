"""Structured Streaming jobs for incoming exports and live change feeds."""
