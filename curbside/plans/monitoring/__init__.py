"""Jobs that monitor tables over time."""
