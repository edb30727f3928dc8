"""Column expressions: coordinates, MAC text, geometry and rounding."""
