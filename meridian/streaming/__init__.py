"""Structured Streaming jobs over the email feed."""
