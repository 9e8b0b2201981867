"""Multi-job pipelines: the plant refresh and the full report batch."""
