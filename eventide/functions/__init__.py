"""Column expressions for event time, text tokens, feed parsing and records."""
