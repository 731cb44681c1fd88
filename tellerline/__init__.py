"""Tellerline: Spark jobs for a retail bank's data warehouse, risk scoring and fraud detection."""

__version__ = "0.1.0"
