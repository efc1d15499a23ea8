"""Data quality checks based on statistical models fitted to warehouse data."""
