"""Jobs that build and maintain the warehouse's tables."""
