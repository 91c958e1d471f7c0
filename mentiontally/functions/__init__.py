"""Column expressions: span slices, message formats, token shapes."""
