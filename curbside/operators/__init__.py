"""Reusable DataFrame transformations that are independent of the lake layout."""
