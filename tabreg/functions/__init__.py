"""Column expressions and task helpers shared by the operators."""
