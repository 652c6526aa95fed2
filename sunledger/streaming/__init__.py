"""Structured Streaming jobs that incrementally update tables as archives, files and readings arrive."""
