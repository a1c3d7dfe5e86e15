"""Readers of the landed inputs and writers of the derived tables."""
