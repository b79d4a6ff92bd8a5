"""Structured Streaming jobs over the live order event feed."""
