"""Data quality checks and profiling for the stored odds history."""
