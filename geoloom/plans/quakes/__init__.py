"""Earthquake catalogue jobs."""
