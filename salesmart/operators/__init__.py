"""Domain-agnostic DataFrame operations that preserve parallelism on skewed data."""
