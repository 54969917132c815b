"""Shared test data builders, comparison helpers and row-by-row reference implementations."""
