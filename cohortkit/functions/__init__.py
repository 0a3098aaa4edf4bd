"""Column-expression helpers: missing-value tests, binning expressions,
interval labels, predicate text handling and conditional columns."""
