"""Spherical geometry and the world grid. Angles are in degrees."""

EARTH_RADIUS_M = 6_371_009

CELL_WIDTH = 30
CELL_HEIGHT = 20
GRID_COLUMNS = 12


def grid_x(lon: str) -> str:
    """Return the grid column (1 to 12, eastward from Greenwich), or 0 for an invalid longitude."""
    return (
        f"CASE WHEN abs({lon}) > 180 THEN 0 WHEN {lon} = 180 THEN {GRID_COLUMNS // 2} "
        f"ELSE int(pmod(floor({lon} / {CELL_WIDTH}), {GRID_COLUMNS})) + 1 END"
    )


def grid_y(lat: str) -> str:
    """Return the grid row (1 to 8, north to south). The first and last rows extend to the poles."""
    return (
        f"CASE WHEN {lat} >= 60 THEN 1 WHEN {lat} < -60 THEN 8 "
        f"ELSE 4 - int(floor({lat} / {CELL_HEIGHT})) END"
    )


def great_circle_km(
    lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float = EARTH_RADIUS_M / 1000
) -> str:
    """Compute the haversine distance, which stays accurate for points that are metres apart."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"({2 * radius_km}D * atan2(sqrt(abs({haversine})), sqrt(abs(1 - ({haversine})))))"


def ring_vertex(
    lat: str, lon: str, radius_m: str, vertex_index: str, num_vertices: int
) -> tuple[str, str]:
    """Compute the latitude and longitude of one vertex of a regular ring around a point.

    Vertices are ordered clockwise from north, and index ``num_vertices`` repeats index 0 to close
    the ring. Longitudes are wrapped to [-180, 180).
    """
    bearing = f"radians(360D * ({vertex_index} % {num_vertices}) / {num_vertices})"
    arc = f"({radius_m} / {EARTH_RADIUS_M}D)"
    sin_lat = f"sin(radians({lat}))"
    cos_lat = f"cos(radians({lat}))"
    northward = f"sin({arc}) * cos({bearing})"
    eastward = f"sin({arc}) * sin({bearing})"
    sin_vertex_lat = f"{sin_lat} * cos({arc}) + {cos_lat} * {northward}"
    delta_lon = f"atan2({eastward}, {cos_lat} * cos({arc}) - {sin_lat} * {northward})"
    return (
        f"degrees(asin(least(1D, greatest(-1D, {sin_vertex_lat}))))",
        f"(pmod({lon} + degrees({delta_lon}) + 180, 360) - 180)",
    )


def ring_latitude_range(lat: str, radius_m: str, num_vertices: int) -> tuple[str, str]:
    """Return the minimum and maximum vertex latitude of a ring.

    Latitude is monotonic from the northern vertex to the opposite one, so only those are evaluated.
    """
    lats = [
        ring_vertex(lat, "0", radius_m, str(i), num_vertices)[0]
        for i in (0, num_vertices // 2)
    ]
    return f"least({', '.join(lats)})", f"greatest({', '.join(lats)})"
