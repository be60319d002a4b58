"""Synthetic test data generation at any scale, with defect injection."""
