"""Models fitted to stored historical data."""
