"""Column expressions: calendar parts, cleaning and safe arithmetic."""
