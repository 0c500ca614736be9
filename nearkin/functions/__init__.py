"""Column expressions and their supporting NumPy kernels."""
