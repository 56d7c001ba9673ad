"""Structured Streaming jobs over a frame-record stream (Kafka or archived files)."""
