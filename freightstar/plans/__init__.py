"""Scheduled jobs for cleaning, loading, refreshing and merging changes."""
