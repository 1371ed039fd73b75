"""Matrix factorisation objectives, training and fitted models."""
