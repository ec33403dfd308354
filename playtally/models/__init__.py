"""Models trained on event data. All produce reproducible results."""
