"""DataFrame operators: the spatial join and the counts, folds and graphs built on it."""
