"""Spark query plan helpers: shared storage, size checks and data layout."""
