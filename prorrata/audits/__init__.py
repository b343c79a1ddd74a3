"""Read-only data quality checks for input files and stored tables."""
