"""Column expressions: rounding, id and label parsing, token rules."""
