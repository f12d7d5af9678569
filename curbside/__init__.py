"""Curbside: a cab-trip and weather data lake, built and queried with PySpark."""

__version__ = "0.1.0"
