"""Structured Streaming jobs that incrementally update tables as rides and archives arrive."""
