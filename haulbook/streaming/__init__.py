"""Structured Streaming jobs that update the warehouse as records arrive."""
