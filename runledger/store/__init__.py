"""Parquet tables with atomic commits: the versioned dataset and keyed tables."""
