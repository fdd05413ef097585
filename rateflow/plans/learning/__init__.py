"""Machine learning models, each trained on history before a cutoff and evaluated on later data."""
