"""Data profiling, constraint checks and reconciliation. These report issues without modifying their inputs."""
