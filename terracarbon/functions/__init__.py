"""Column expressions: null handling, exact sums, projections, binning."""
