"""Reports composed from the operators: chart tables, labels, the bundle and the full chain."""
