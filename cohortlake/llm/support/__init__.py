"""Shared operator utilities: corpus input, word hashing, packed shuffles and scratch tables."""
