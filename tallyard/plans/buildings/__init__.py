"""Earthquake damage pipeline: train severe damage classifiers from three building tables."""
