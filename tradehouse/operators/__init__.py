"""Reusable DataFrame transformations from which the plans are composed."""
