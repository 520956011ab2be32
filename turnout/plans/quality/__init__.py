"""Data quality checks run on a raw export before it is ingested."""
