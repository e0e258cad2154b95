"""Column functions (rounding, keys, labels, ids) and calendar expressions."""
