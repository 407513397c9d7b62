"""Reusable DataFrame transformations designed to handle data skew."""
