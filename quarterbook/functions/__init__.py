"""Column expressions used by the operators. All are native Catalyst expressions."""
