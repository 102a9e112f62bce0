"""Column expressions: dates, codes, names."""
