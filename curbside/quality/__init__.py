"""Data quality checks, check suites and table comparisons."""
