"""Sinks that publish their output atomically and never delete files."""
