"""Jobs that process the run log of models and checks."""
