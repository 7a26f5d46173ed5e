"""Models trained on historical data, for checks that fixed thresholds cannot cover."""
