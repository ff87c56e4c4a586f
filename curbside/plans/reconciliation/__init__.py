"""Jobs that compare one table with another."""
