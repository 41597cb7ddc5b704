"""Column expressions: export parsing rules, time-to-live, and their SQL forms."""
