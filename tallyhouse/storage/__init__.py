"""Storage utilities: scratch space, keyed tables and output safety checks."""
