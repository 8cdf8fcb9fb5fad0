"""Operators of a training-data pipeline: deduplication, language, packing, search, scoring and extraction."""
