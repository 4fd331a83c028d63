"""Validate curated CSV sheets, load them into the master table, and build fact tables from them."""
