"""Batch jobs for data lake ingestion, maintenance and reporting."""
