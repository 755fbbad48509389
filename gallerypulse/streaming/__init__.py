"""Structured Streaming jobs that consume the message feed."""
