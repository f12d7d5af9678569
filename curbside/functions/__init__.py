"""Shared column expressions for timestamps, exact amounts, checksums and strict JSON parsing."""
