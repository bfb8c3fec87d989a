"""Operators for loading, searching, summarising and visualising the earthquake catalogue."""
