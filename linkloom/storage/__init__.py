"""Storage for intermediate results and published tables."""
