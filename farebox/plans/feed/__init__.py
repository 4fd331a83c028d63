"""The raw monthly feed: downloads, CSV snapshots and the record log."""
