"""Models trained on historical applications."""
