"""Preparing text corpora for training language models: filtering, deduplication, scoring and packing."""
