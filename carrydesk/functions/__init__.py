"""Column expressions for exact decimal and UTC time arithmetic, pair metrics and row validation."""
