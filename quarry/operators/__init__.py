"""General DataFrame-in, DataFrame-out operators."""
