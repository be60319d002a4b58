"""Supplier reports: lead times, risk scores and revenue exposure to supplier concentration."""
