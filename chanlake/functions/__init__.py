"""Column expressions used across the warehouse: time, payload, text and path rules."""
