"""Maintenance and profiling of the cleaned history table."""
