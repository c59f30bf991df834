"""Column expressions: exact rounding, the as-of rule and day counts, key normalisation."""
