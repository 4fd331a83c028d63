"""Incremental updates to stored tables, without full rebuilds."""
