"""Spark jobs for cleaning, analysing, forecasting and modelling messy tabular data."""

__version__ = "0.1.0"
