"""Column expressions for calendar features, ride measures, parsing and pseudorandom values."""
