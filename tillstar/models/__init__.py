"""Models trained on the star schema and evaluated on held-out data."""
