"""Reusable DataFrame operators: lookups, totals, trends, reshaping, rasters."""
