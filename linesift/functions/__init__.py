"""Column expressions, plus array utilities that run inside Spark tasks."""
