"""Ridership and cost reports."""
