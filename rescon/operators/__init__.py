"""Operators on typed tables: sampling, pair merging, features, models, metrics."""
