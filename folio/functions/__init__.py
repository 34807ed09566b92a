"""Column-level helpers: null-safe comparisons, exact money sums, safe division."""
