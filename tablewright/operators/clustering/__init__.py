"""Clustering, dimensionality reduction and cluster evaluation metrics. Features must be finite numbers."""
