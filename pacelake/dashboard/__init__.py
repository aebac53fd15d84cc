"""Datasets for the six dashboard pages, computed for all athletes at once."""
