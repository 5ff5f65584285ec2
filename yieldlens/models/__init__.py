"""Models trained on the cleaned log."""
