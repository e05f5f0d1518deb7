"""Machine learning models trained on the feeds. Predictions are evaluated on held-out data."""
