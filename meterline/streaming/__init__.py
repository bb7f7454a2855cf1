"""Structured Streaming jobs for pricing usage and maintaining cost pools as records arrive."""
