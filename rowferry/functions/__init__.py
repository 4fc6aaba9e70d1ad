"""Column expressions: conversions between text and typed values, and time arithmetic."""
