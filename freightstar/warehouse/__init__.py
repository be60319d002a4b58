"""The star schema: row validation, dimensions, facts and storage."""
