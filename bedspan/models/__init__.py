"""Training, scoring and comparison of length-of-stay range models."""
