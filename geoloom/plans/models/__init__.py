"""Training, scoring and evaluation jobs for models of historical weather data."""
