"""Structured Streaming jobs. Each function starts its queries in a ``Job``, which the caller waits for or stops."""
