"""Structured Streaming jobs over landed payloads, bronze and the operations log."""
