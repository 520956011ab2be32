"""Patient attendance history and no-show rates."""
