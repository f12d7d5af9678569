"""Demand analytics by time, location and weather."""
