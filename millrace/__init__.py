"""Millrace: cleaning, warehousing, reporting and anomaly detection for factory data on Spark."""

__version__ = "0.1.0"
