"""Column expressions: JSON route access, time handling and shares."""
