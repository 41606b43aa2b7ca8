"""Column expressions for parsing messy text and exact money arithmetic."""
