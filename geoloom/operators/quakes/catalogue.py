"""Parse GeoJSON features into catalogue rows, and serialise catalogue rows as JSON records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions import geo
from geoloom.functions.expressions import all_not_null, json_object
from geoloom.operators.ordering import with_global_row_number
from geoloom.operators.versions import get_latest_per_key

TIME_ORDER = ("time_ms", "event_id")
CELL_COLUMNS = ("quadrant_x", "quadrant_y", "quadrant")

# Largest offset from the Unix epoch, in milliseconds, that a timestamp can represent.
MAX_TIME_MS = (2**63 - 1) // 1000

# Parse coordinates as variants so that an invalid depth does not null out longitude and latitude.
_FEATURE_SCHEMA = (
    "struct<id: string, properties: struct<mag: double, place: string, time: bigint>, "
    "geometry: struct<coordinates: array<variant>>>"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_features(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each event, with its grid cell and original JSON.

    A feature is valid if it is well-formed JSON with an ID, a time and a position, and its place
    is not the empty string. Invalid rows are skipped and never replace an earlier version.
    """
    # from_json returns partial results on error and ignores trailing text. A sentinel field
    # after the feature is parsed only if the feature is exactly one JSON value.
    wrapped_json = """concat('{"value":', feature, ',"is_complete":true}')"""
    parse_expr = f"from_json({wrapped_json}, 'value {_FEATURE_SCHEMA}, is_complete boolean', {_STRICT_JSON_OPTIONS})"
    # Wrap in a generator so the JSON is parsed once, rather than again for each filter below.
    features = raw_df.selectExpr("load_seq", "feature", f"inline(array({parse_expr}))")
    valid_events = (
        features.filter("is_complete")
        .selectExpr(
            "value.id AS event_id",
            "value.properties.place AS place",
            "value.properties.mag AS magnitude",
            f"{_coordinate_expr(2)} AS depth",
            f"{_coordinate_expr(1)} AS latitude",
            f"{_coordinate_expr(0)} AS longitude",
            "value.properties.time AS time_ms",
            "feature AS geojson",
            "load_seq",
        )
        .filter(
            f"event_id <> '' AND NOT place <=> '' AND {all_not_null(['longitude', 'latitude'])} "
            f"AND time_ms BETWEEN {-MAX_TIME_MS} AND {MAX_TIME_MS}"
        )
    )
    events = get_latest_per_key(valid_events, ["event_id"]).selectExpr(
        "*", "timestamp_millis(time_ms) AS event_time"
    )
    return with_grid_cell(events)


def with_grid_cell(events: DataFrame) -> DataFrame:
    """Compute the three grid cell columns from each event's coordinates."""
    x = geo.grid_x("longitude")
    y = geo.grid_y("latitude")
    cell_exprs = (x, y, f"concat(string({x}), ',', string({y}))")
    return events.withColumns(
        {name: F.expr(expr) for name, expr in zip(CELL_COLUMNS, cell_exprs)}
    )


def compute_missing_grid_cells(events: DataFrame) -> DataFrame:
    """Return the ID and recomputed grid cell columns of each event with a null cell column."""
    events_to_backfill = events.filter(f"NOT ({all_not_null(CELL_COLUMNS)})")
    return with_grid_cell(events_to_backfill).select("event_id", *CELL_COLUMNS)


def to_json_records(events: DataFrame) -> DataFrame:
    """Serialise each event as a ``json_record``, indexed consecutively in time order."""
    passthrough_cols = (
        "place",
        "magnitude",
        "depth",
        "latitude",
        "longitude",
        "quadrant",
    )
    indexed = with_global_row_number(
        events.select(*TIME_ORDER, *passthrough_cols), TIME_ORDER, "row_index"
    )
    fields = {"index": "row_index", "event_id": "event_id", "event_time": "time_ms"}
    json_expr = json_object(fields | {name: name for name in passthrough_cols})
    return indexed.selectExpr(
        "event_id", "row_index", "time_ms", f"{json_expr} AS json_record"
    )


def _coordinate_expr(index: int) -> str:
    """Build a SQL expression for the coordinate at ``index``, or null if it is not a JSON number.

    ``to_json`` keeps the quotes around a string, so strings fail the cast.
    """
    return f"try_cast(to_json(get(value.geometry.coordinates, {index})) AS double)"
