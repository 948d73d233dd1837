"""Column expressions shared by the operators: exact decimal means, time buckets, formatting."""
