"""Column expressions and schema helpers that perform no I/O or shuffles."""
