"""Models that train on the earlier months of the cleaned items and score the later months.

Each ``fit_`` function returns a model with ``transform``, which can be saved and applied elsewhere.
"""
