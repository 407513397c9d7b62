"""Compliance reports: audit non-conformities, their distribution and their root causes."""
