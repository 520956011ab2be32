"""Model evaluation based on stored predictions."""
