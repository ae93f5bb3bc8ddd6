"""Column expressions: time arithmetic on epoch milliseconds, speed rules, text forms."""
