"""Machine learning jobs trained on historical records and evaluated on held-out rows."""
