"""Column expressions: time conversions, calendar parts and generated keys."""
