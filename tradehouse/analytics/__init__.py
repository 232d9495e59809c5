"""Analytical queries: views, aggregates, and standard and supplementary analyses."""
