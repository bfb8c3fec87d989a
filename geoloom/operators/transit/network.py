"""Build segments, links and per-agency network geometry from stop times.

Stop times are aggregated by ID only. Names and coordinates are joined to the much smaller results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from geoloom.functions import geo
from geoloom.functions.expressions import columns, literal, format_template
from geoloom.operators.components import EDGES_PER_TASK, connected_components
from geoloom.operators.joins import broadcast_if_small, look_up
from geoloom.operators.ordering import (
    GROUP_ROWS_PER_TASK,
    with_lead_value,
    repartition_for_fanout,
)
from geoloom.operators.transit.lines import TRIP_KEY
from geoloom.storage.scratch import materialize

AGENCY = ["feed_id", "agency_id"]
ROUTE = ["feed_id", "route_id"]
STOP = ["feed_id", "stop_id"]
LINK = [*AGENCY, "from_stop_id", "to_stop_id"]
FLAT_COLUMNS = (
    *(
        *TRIP_KEY,
        "stop_order",
        "agency_id",
        "agency_name",
        "route_id",
        "route_long_name",
    ),
    *("stop_id", "stop_name", "stop_lat", "stop_lon", "arrival_s", "departure_s"),
)

LABEL = format_template("From {start} to {end}", start="from_name", end="to_name")

# Display bands: longer segments are drawn at a higher altitude and are visible from farther away.
SHORT_KM, LONG_KM = 200, 500
LOW_ALTITUDE_M, HIGH_ALTITUDE_M = 5000, 50000
NEAR_SCALE = 50000
MIDDLE_SCALE = 100000
FAR_SCALE = 1500000


def filter_by_agency(
    rows: DataFrame, feed_ids: Sequence[int] | None, agency_ids: Sequence[str] | None
) -> DataFrame:
    """Filter rows by feed and agency ID. ``None`` disables the corresponding filter."""
    if feed_ids is not None:
        rows = rows.filter(
            f"feed_id IN ({', '.join(str(int(i)) for i in feed_ids) or 'NULL'})"
        )
    if agency_ids is not None:
        rows = rows.filter(
            f"agency_id IN ({', '.join(map(literal, agency_ids)) or 'NULL'})"
        )
    return rows


def join_trip_agencies(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each trip with its ``route_id`` and that route's ``agency_id``."""
    route_agencies = routes.select("feed_id", "route_id", "agency_id")
    return look_up(trips.select(*TRIP_KEY, "route_id"), route_agencies, ROUTE)


def denormalize_trips(
    agencies: DataFrame, routes: DataFrame, trips: DataFrame
) -> DataFrame:
    """Join route and agency attributes to each trip."""
    denormalized_routes = look_up(
        routes.select(*ROUTE, "route_long_name", "agency_id"),
        agencies.select(*AGENCY, "agency_name"),
        AGENCY,
    )
    return look_up(trips.select(*TRIP_KEY, "route_id"), denormalized_routes, ROUTE)


def denormalize_timetable(trip_stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Add stop attributes to stop times already joined to :func:`denormalize_trips` output."""
    return look_up(trip_stop_times, stops.drop("load_seq"), STOP).select(*FLAT_COLUMNS)


def segments(
    stop_times: DataFrame,
    keep: Sequence[str] = (),
    rows_per_task: int = GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Return each trip's consecutive stop pairs, numbered from 1, with the ``keep`` columns."""
    origins = stop_times.selectExpr(
        *TRIP_KEY, *keep, "stop_order AS segment_no", "stop_id AS from_stop_id"
    )
    return with_lead_value(
        origins, TRIP_KEY, "segment_no", "from_stop_id", "to_stop_id", rows_per_task
    )


def with_segment_endpoints(stop_pairs: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the name and coordinates of both stops in each pair, and their ``distance_km``."""
    for endpoint in ("from", "to"):
        endpoint_stops = stops.selectExpr(
            "feed_id",
            f"stop_id AS {endpoint}_stop_id",
            *(
                f"stop_{attribute} AS {endpoint}_{attribute}"
                for attribute in ("name", "lat", "lon")
            ),
        )
        stop_pairs = look_up(
            stop_pairs, endpoint_stops, ["feed_id", f"{endpoint}_stop_id"]
        )
    distance = geo.great_circle_km("from_lat", "from_lon", "to_lat", "to_lon")
    return stop_pairs.selectExpr("*", f"{distance} AS distance_km")


def altitude(length_km: str, long_haul: bool) -> str:
    """Return a SQL expression for the display altitude of a feature of the given length."""
    if long_haul:
        return str(HIGH_ALTITUDE_M)
    return f"if({length_km} <= {SHORT_KM}, {LOW_ALTITUDE_M}, {HIGH_ALTITUDE_M})"


def with_display_band(stop_pairs: DataFrame, long_haul: bool = False) -> DataFrame:
    """Add ``altitude_m`` and ``view_scale``. Long-haul networks always use the top band."""
    scale_expr = (
        f"CASE WHEN {long_haul} OR distance_km > {LONG_KM} THEN {FAR_SCALE} "
        f"WHEN distance_km >= {SHORT_KM} THEN {MIDDLE_SCALE} ELSE {NEAR_SCALE} END"
    )
    altitude_expr = altitude("distance_km", long_haul)
    return stop_pairs.selectExpr(
        "*", f"{altitude_expr} AS altitude_m", f"{scale_expr} AS view_scale"
    )


def get_trip_endpoints(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each trip's endpoints and label. ``is_long`` flags trips with intermediate stops."""
    endpoints = stop_times.groupBy(*TRIP_KEY).agg(
        *columns(
            "min_by(stop_id, stop_order) AS from_stop_id",
            "max_by(stop_id, stop_order) AS to_stop_id",
            "max(stop_order) AS stop_count",
        )
    )
    return with_segment_endpoints(endpoints, stops).selectExpr(
        *TRIP_KEY,
        "from_stop_id AS first_stop_id",
        "to_stop_id AS last_stop_id",
        "stop_count",
        f"{LABEL} AS trip_label",
        "stop_count > 2 AS is_long",
    )


def links(agency_segments: DataFrame) -> DataFrame:
    """Return each agency's distinct directed stop pairs with their segment counts."""
    return agency_segments.groupBy(*LINK).agg(*columns("count(*) AS segment_count"))


def build_links_with_first_segment(agency_segments: DataFrame) -> DataFrame:
    """Return each agency's directed stop pairs with their lowest ``(trip_id, segment_no)``."""
    return agency_segments.groupBy(*LINK).agg(
        *columns("min((trip_id, segment_no)) AS first_run")
    )


def served_stops(links_with_endpoints: DataFrame) -> DataFrame:
    """Return the stops on each agency's links, with the length of each stop's first segment.

    Expects :func:`build_links_with_first_segment` output with :func:`with_segment_endpoints` applied.
    """
    endpoint_structs = (
        f"({endpoint}_stop_id AS stop_id, {endpoint}_name AS stop_name, "
        f"{endpoint}_lat AS stop_lat, {endpoint}_lon AS stop_lon)"
        for endpoint in ("from", "to")
    )
    return (
        links_with_endpoints.selectExpr(
            "*", f"inline(array({', '.join(endpoint_structs)}))"
        )
        .groupBy(*AGENCY, "stop_id", "stop_name", "stop_lat", "stop_lon")
        .agg(*columns("min_by(distance_km, first_run) AS first_segment_km"))
    )


def compute_agency_extents(
    agency_segments: DataFrame, stops: DataFrame, all_stops: bool = False
) -> DataFrame:
    """Compute the bounding box and midpoint of the origin stops of each agency's segments.

    If ``all_stops`` is true, also include stops that appear only as destinations.
    """
    stop_id_expr = (
        "explode(array(from_stop_id, to_stop_id))" if all_stops else "from_stop_id"
    )
    agency_stops = agency_segments.selectExpr(
        *AGENCY, f"{stop_id_expr} AS stop_id"
    ).distinct()
    axes = ("lat", "lon")
    return (
        look_up(agency_stops, stops, STOP)
        .groupBy(*AGENCY)
        .agg(
            *columns(
                *(
                    f"{bound}(stop_{axis}) AS {bound}_{axis}"
                    for axis in axes
                    for bound in ("min", "max")
                ),
                *(
                    f"(min(stop_{axis}) + max(stop_{axis})) / 2 AS mid_{axis}"
                    for axis in axes
                ),
            )
        )
    )


def compute_trip_digests(stop_times: DataFrame) -> DataFrame:
    """Compute each trip's ``stop_count`` and a 128-bit ``digest`` of its stop sequence.

    Each stop is hashed with its position, so the digest is order-sensitive. Combining the hashes
    with XOR allows partial aggregation, so no task has to collect a whole trip, however long.
    """
    hash_exprs = (
        f"bit_xor(xxhash64({seed}, stop_order, stop_id))" for seed in range(2)
    )
    digest_expr = f"array({', '.join(hash_exprs)}) AS digest"
    return stop_times.groupBy(*TRIP_KEY).agg(
        *columns("int(count(*)) AS stop_count", digest_expr)
    )


def find_stop_patterns(
    stop_times: DataFrame, trips: DataFrame, rows_per_task: int = GROUP_ROWS_PER_TASK
) -> DataFrame:
    """Find each route's distinct stop sequences and their trip counts. Scans ``stop_times`` twice.

    Trips are grouped by digest, and the sequence is built only for the first trip in each group.
    Its stops are sorted and concatenated in bounded blocks, so the final aggregation collects
    only one string per block.
    """
    patterns = materialize(
        compute_trip_digests(stop_times)
        .join(trips.select(*TRIP_KEY, "route_id"), TRIP_KEY, "left")
        .groupBy(*ROUTE, "stop_count", "digest")
        .agg(*columns("min(trip_id) AS trip_id", "count(*) AS trip_count"))
    )
    first_trips = broadcast_if_small(patterns.select(TRIP_KEY), patterns.count())

    def concat_in_order(order_col: str, value_col: str) -> list[Column]:
        sorted_values = (
            f"sort_array(collect_list(({order_col}, {value_col}))).{value_col}"
        )
        return columns(f"array_join({sorted_values}, '>') AS stop_ids")

    stop_sequences = (
        look_up(stop_times, first_trips, TRIP_KEY, "left_semi")
        .groupBy(*TRIP_KEY, *columns(f"stop_order div {rows_per_task} AS block"))
        .agg(*concat_in_order("stop_order", "stop_id"))
        .groupBy(*TRIP_KEY)
        .agg(*concat_in_order("block", "stop_ids"))
    )
    return patterns.join(stop_sequences, TRIP_KEY).selectExpr(
        *ROUTE, "trip_id AS first_trip_id", "trip_count", "stop_count", "stop_ids"
    )


def densify(stop_pairs: DataFrame, key: Sequence[str], points: int) -> DataFrame:
    """Interpolate evenly spaced points along each stop pair, with the distance to the next point.

    Expects rows from :func:`with_segment_endpoints`, uniquely identified by ``key``.
    Interpolation is linear in degrees and excludes the end point.
    """
    if points < 1:
        raise ValueError("a path needs at least one point")

    def interpolate(axis: str, index_expr: str) -> str:
        return f"(from_{axis} + {index_expr} * (to_{axis} - from_{axis}) / {points})"

    current_point = [interpolate(axis, "point_no") for axis in ("lat", "lon")]
    next_point = [interpolate(axis, "(point_no + 1)") for axis in ("lat", "lon")]
    return (
        repartition_for_fanout(stop_pairs, key)
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point_no")
        .selectExpr(
            *key,
            "point_no",
            f"{current_point[0]} AS lat",
            f"{current_point[1]} AS lon",
            f"{geo.great_circle_km(*current_point, *next_point)} AS step_km",
        )
    )


def find_connected_components(
    trip_segments: DataFrame, stops: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each stop with its connected component in its feed's network."""
    components = connected_components(
        stops.selectExpr("feed_id AS graph", "stop_id AS node"),
        trip_segments.selectExpr(
            "feed_id AS graph", "from_stop_id AS a", "to_stop_id AS b"
        ),
        edges_per_task,
    )
    return components.withColumnsRenamed({"graph": "feed_id", "node": "stop_id"})
