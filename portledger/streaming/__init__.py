"""Structured Streaming jobs that consume feed deliveries as they arrive."""
