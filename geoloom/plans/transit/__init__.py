"""Jobs that process GTFS feeds and transit networks."""
