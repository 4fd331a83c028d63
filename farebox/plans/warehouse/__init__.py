"""The star schema built from the curated master."""
