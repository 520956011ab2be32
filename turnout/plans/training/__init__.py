"""Model training and hyperparameter tuning."""
