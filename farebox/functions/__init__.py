"""Column expressions for cleaning text, parsing formatted numbers and handling months."""
