"""Sales marts, fraud features and data-quality monitoring for a food-truck chain, on PySpark."""
