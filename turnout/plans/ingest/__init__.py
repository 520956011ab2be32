"""Ingestion and cleaning of exports and uploads."""
