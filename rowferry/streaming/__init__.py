"""Structured Streaming jobs that process extracts and call logs incrementally."""
