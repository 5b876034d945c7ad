"""Column expressions: epoch arithmetic and typed JSON values."""
