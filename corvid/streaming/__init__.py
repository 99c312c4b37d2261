"""Structured Streaming variants of the landing readers: the same parsing, applied to files as they
land, with bounded state."""
