"""Migrate a legacy web shop's data to a new shop's schema with Spark, and validate the result."""

__version__ = "0.1.0"
