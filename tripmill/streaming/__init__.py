"""Structured Streaming jobs that incrementally update the tables as trips arrive."""
