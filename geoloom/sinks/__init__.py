"""Document writers for KML/KMZ maps and GTFS feeds. Files are written by the executors."""
