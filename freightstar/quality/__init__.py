"""Data profiling and quality checks that run before loading."""
