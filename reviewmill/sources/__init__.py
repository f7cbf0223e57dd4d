"""Readers and writers for source files, lookups, lake tables, dated snapshots and the catalog."""
