"""Structured Streaming jobs that incrementally update stored tables as changes, protocols and exports arrive."""
