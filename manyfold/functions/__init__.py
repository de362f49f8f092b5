"""Column expressions and small reusable Spark building blocks."""
