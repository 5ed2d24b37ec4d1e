"""Machine learning models trained on the casework data."""
