"""Column expressions and report helpers shared by the operators."""
