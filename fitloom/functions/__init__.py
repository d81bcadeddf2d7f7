"""Column expressions for scalars, arrays and CSV cells."""
