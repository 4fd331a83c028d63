"""Readers for the input tables, CSV files and paginated JSON feeds."""
