"""Synthetic exports at any scale, for demos and load tests."""
