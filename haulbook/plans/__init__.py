"""Batch jobs: each combines operators and writes their results to the warehouse."""
