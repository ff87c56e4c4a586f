"""Column functions built on native Spark expressions."""
