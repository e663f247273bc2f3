"""Read-only data quality checks to run before and after loads."""
