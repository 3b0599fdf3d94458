"""Models trained on historical accident data."""
