"""Data quality and profiling reports that summarise the large tables."""
