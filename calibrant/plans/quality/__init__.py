"""Data quality checks on the snapshot logs that feed all downstream models."""
