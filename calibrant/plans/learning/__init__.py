"""Lightweight models trained on the laboratory's historical data."""

from datetime import datetime

# Train/test split cutoff: models are trained on earlier data and tested on the rest.
TEST_PERIOD_START = datetime(2025, 1, 1)
