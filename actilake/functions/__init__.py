"""Column expressions and small array kernels used inside the operators."""
