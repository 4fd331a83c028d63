"""Structured Streaming jobs.

Results do not depend on batch boundaries, arrival order or restarts. Reports are revised and
replayed months late, so no job sets a watermark and late data is never dropped.
"""
