"""Column expressions: payload parsing and coercion, window arithmetic, wire formats."""
