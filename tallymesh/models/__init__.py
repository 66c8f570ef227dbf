"""Classifiers trained on triangle-based graph features."""
