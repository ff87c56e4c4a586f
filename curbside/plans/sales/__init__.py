"""Reports and derived columns for orders and web traffic."""
