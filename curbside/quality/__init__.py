"""Data quality checks for the raw data and the nightly job outputs."""
