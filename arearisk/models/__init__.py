"""Feature preparation, the four regressors and their cross-validation."""
