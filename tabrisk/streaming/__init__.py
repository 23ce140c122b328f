"""Structured Streaming jobs over transaction tables that arrive as files."""
