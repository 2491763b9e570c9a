"""Column expression helpers that take column names and build on native Spark functions."""
