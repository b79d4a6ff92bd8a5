"""Column expressions and numeric helpers shared by the operators."""
