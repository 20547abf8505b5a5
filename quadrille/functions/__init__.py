"""Column expressions, and the array helpers used inside Arrow tasks."""
