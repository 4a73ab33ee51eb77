"""Column expressions: exact decimal arithmetic and calendar periods."""
