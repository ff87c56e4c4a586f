"""Jobs that process card transactions."""
