"""Jobs that validate individual tables against data quality rules."""
