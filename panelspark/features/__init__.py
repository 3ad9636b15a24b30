"""Feature engineering: stateless column transforms and stages fitted on training data."""
