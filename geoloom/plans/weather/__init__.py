"""Jobs that process weather stations and their records."""
