"""Sensor feed profiling and anomaly classification."""
