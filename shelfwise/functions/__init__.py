"""Column expressions and small array kernels that run on executors."""
