"""Core operators designed to handle skewed keys."""
