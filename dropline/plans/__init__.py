"""Pipelines assembled from the generic operators."""
