"""Extraction quality evaluation, with and without ground-truth labels."""
