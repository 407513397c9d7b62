"""Process mining on the laboratory's order state change log."""
