"""Transformations from landing through bronze and silver to the gold star schema."""
