"""Structured Streaming jobs for serving API requests and monitoring drift."""
