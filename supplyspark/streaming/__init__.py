"""Structured Streaming jobs over landing folders of raw extract files."""
