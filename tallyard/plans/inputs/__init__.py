"""Data profiling of the raw inputs, before any transformations."""
