"""Apartment listings: CSV ingestion, preparation and a ridge regression price model."""
