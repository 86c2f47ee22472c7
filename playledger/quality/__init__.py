"""Diagnostics that identify the values, keys and rows behind a failed data quality check."""
