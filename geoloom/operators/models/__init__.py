"""Regression, clustering and province classification models for the cleaned weather history."""
