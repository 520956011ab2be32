"""Feature preparation and profiling before training."""
