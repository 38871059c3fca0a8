"""Machine learning models trained on historical imports."""
