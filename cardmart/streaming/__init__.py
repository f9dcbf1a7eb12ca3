"""Structured Streaming jobs over the transaction and edit landing folders."""
