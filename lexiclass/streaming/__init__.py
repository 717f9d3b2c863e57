"""Structured Streaming jobs over arriving documents and human feedback."""
