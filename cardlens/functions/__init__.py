"""Column expressions shared by the operators (keys, dates, text, statistics)."""
