"""Classification metrics for any grouping of scored rows, computed from aggregated counts."""
