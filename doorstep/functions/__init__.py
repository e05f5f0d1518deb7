"""Column expressions using only built-in functions, independent of the session time zone."""
