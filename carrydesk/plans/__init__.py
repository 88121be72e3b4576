"""Market analytics as DataFrame transformations. Nothing in this package writes to a store."""
