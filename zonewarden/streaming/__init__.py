"""Structured Streaming jobs over arriving event reports."""
