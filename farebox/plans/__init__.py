"""Reusable DataFrame plans that are robust to data skew."""
