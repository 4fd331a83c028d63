"""Generic DataFrame operators with no transit-specific logic."""
