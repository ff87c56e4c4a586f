"""Read source tables and write tables atomically, so interrupted jobs leave no partial results."""
