"""Column expressions and executor-side sparse vector operations."""
