"""Streaming jobs that incrementally update tables from orders, shipments and stock counts."""
