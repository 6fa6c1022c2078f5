"""Structured Streaming jobs over arriving readings, point files and graph edits."""
