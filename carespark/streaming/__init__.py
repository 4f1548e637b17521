"""Structured Streaming jobs over Bundle documents and NDJSON export files."""
