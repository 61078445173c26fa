"""Column expressions: routing, conversions, decimals and JSON payloads."""
