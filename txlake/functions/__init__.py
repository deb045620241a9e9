"""Column expressions: row-level building blocks that never shuffle."""
