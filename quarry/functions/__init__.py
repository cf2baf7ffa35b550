"""Column-expression helpers and vectorized distribution functions."""
