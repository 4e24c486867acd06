"""Readers for tables, CSV files and JSON exports, and writers for job output."""
