"""Continuous jobs over a landing folder of pair-line files (Structured Streaming)."""
