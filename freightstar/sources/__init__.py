"""Readers and writers for raw inputs, CSV files, scratch storage and versioned tables."""
