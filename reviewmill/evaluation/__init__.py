"""Metrics and error analysis over stored predictions."""
