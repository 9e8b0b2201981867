"""Readers for source exports and access to the directories where jobs store their tables."""
