"""Data quality checks and reports. Failed checks are returned as rows, not raised as errors."""
