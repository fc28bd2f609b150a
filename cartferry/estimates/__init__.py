"""Approximate statistics for migration planning, and models that impute flags missing from the legacy data."""
