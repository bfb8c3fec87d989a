"""Warehouse table definitions: schemas, keys and physical layout."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from geoloom.functions.times import utc_date
from geoloom.metrics import CORE_METRICS, LIMIT_COLUMNS
from geoloom.sources import feeds
from geoloom.sources.feeds import ARRIVAL_ORDER, to_ddl_schema, columns_of_type

# Partition years are clamped to this range, so invalid dates cannot inflate the file count.
FIRST_YEAR, LAST_YEAR = 1900, 2100
NUM_BUCKETS = 16


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a warehouse table.

    Among rows with the same ``key``, the one with the greatest ``recency`` values is the latest.
    The table is partitioned by the year of ``dated_by`` (a date or epoch-millisecond column) and
    by the hash of ``bucketed_by``, where set. ``cluster_by`` range-partitions rows into files, so
    that a batch touches few of them. Set ``is_indexed`` if none of this can be derived from the
    key; large writes then also build a key-to-file index.
    ``rows_per_file`` limits how much data is rewritten when a single row changes.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    recency: tuple[str, ...] = ()
    dated_by: str | None = None
    sort_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    bucketed_by: str | None = None
    is_indexed: bool = False
    rows_per_file: int | None = None

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return to_ddl_schema(self.columns)

    @property
    def home(self) -> str:
        """The table's folder within a warehouse."""
        return f"tables/{self.name}"

    @property
    def order(self) -> tuple[str, ...]:
        """The columns that files are sorted by, enabling data skipping via Parquet statistics."""
        return self.sort_by or self.key

    def partitions(
        self, available_cols: Collection[str] | None = None
    ) -> dict[str, str]:
        """Map each partition column to its SQL expression.

        If ``available_cols`` is given, include only the partition columns derivable from them.
        """
        available_cols = self.columns if available_cols is None else available_cols
        partition_exprs = {}
        if self.dated_by in available_cols:
            is_date = self.columns[self.dated_by] == "date"
            date_expr = self.dated_by if is_date else utc_date(self.dated_by)
            partition_exprs["year"] = (
                f"least(greatest(year({date_expr}), {FIRST_YEAR}), {LAST_YEAR})"
            )
        if self.bucketed_by in available_cols:
            partition_exprs["bucket"] = _bucket_expr(self.bucketed_by)
        return partition_exprs

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df``, in order and cast to the declared types."""
        if df.dtypes == list(self.columns.items()):
            return df
        if ("load_seq", "bigint") in df.dtypes and self.columns.get(
            "load_seq"
        ) == ARRIVAL_ORDER:
            df = feeds.with_arrival_order(df)
        casts = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return df.selectExpr(*casts)


def _bucket_expr(column: str) -> str:
    """Return the SQL expression for the hash bucket of ``column``.

    Spark shuffles by the same hash, so each task writes few buckets when partitioned by the column.
    """
    return f"pmod(hash({column}), {NUM_BUCKETS})"


def _ingested(
    name: str, key: Mapping[str, str], value_cols: Mapping[str, str], **layout
) -> Table:
    """Define a table ingested from a feed. ``load_seq`` stops stale rows replacing newer ones."""
    columns = {**key, **value_cols, "load_seq": ARRIVAL_ORDER}
    return Table(
        name, columns, tuple(key), ("load_seq",), **{"cluster_by": tuple(key), **layout}
    )


def _derived(
    name: str, key: Mapping[str, str], value_cols: Mapping[str, str], **layout
) -> Table:
    return Table(name, {**key, **value_cols}, tuple(key), **layout)


_STATION_KEY = {"station_id": "string"}
_STATION_DAY_KEY = {"station_id": "string", "measure_date": "date"}
_DAILY_VALUE_COLUMNS = columns_of_type(
    feeds.DAILY_NUMERIC_FIELDS, "double"
) | columns_of_type(feeds.DAILY_STRING_FIELDS, "string")

STATION = _ingested(
    "station",
    _STATION_KEY,
    columns_of_type(["name", "province", "indsinop"], "string")
    | {"latitude": "double", "longitude": "double", "altitude": "int"},
)
STATION_DIRECTORY = _derived(
    "station_directory",
    _STATION_KEY,
    {"list_no": "bigint", "name": "string", "province": "string"}
    | {"latitude": "double", "longitude": "double", "altitude": "int"},
    sort_by=("list_no",),
)
DAILY = _ingested(
    "daily_measurement",
    _STATION_DAY_KEY,
    _DAILY_VALUE_COLUMNS,
    dated_by="measure_date",
    bucketed_by="station_id",
    cluster_by=(
        _bucket_expr("station_id"),
        "unix_date(measure_date) div 7",
        *_STATION_DAY_KEY,
    ),
)
CLEAN_DAILY = _derived(
    "clean_daily_measurement",
    _STATION_DAY_KEY,
    _DAILY_VALUE_COLUMNS,
    dated_by="measure_date",
    bucketed_by="station_id",
)
MONTHLY = _ingested(
    "monthly_measurement",
    _STATION_DAY_KEY,
    {"is_annual": "boolean"}
    | columns_of_type(feeds.MONTHLY_NUMERIC_FIELDS, "double")
    | columns_of_type(feeds.MONTHLY_STRING_FIELDS, "string"),
    dated_by="measure_date",
    cluster_by=("measure_date", "station_id"),
)
STATION_LIMITS = _derived(
    "station_limits",
    _STATION_KEY,
    {"day_count": "bigint"} | columns_of_type(LIMIT_COLUMNS, "double"),
)
METRIC_SERIES = _derived(
    "metric_series",
    {"station_id": "string", "metric": "string", "measure_date": "date"},
    {"metric_value": "double", "point_no": "bigint", "value_count": "bigint"},
)
LATEST_OBSERVATION = Table(
    "latest_observation",
    {"station_id": "string", "observed_at": "timestamp", "name": "string"}
    | columns_of_type(feeds.OBSERVATION_NUMERIC_FIELDS, "double")
    | {"load_seq": ARRIVAL_ORDER},
    key=("station_id",),
    recency=("observed_at", "load_seq"),
)

LINEAR_MODEL = _derived(
    "linear_model",
    {"station_id": "string", "metric": "string"},
    {"reg_param": "double", "fit_intercept": "boolean"}
    | columns_of_type(["slope", "intercept", "rmse"], "double")
    | {"n": "bigint"},
)
REGRESSION_REPORT = _derived(
    "regression_report",
    _STATION_KEY,
    {"test_days": "bigint"}
    | columns_of_type(
        (metric + suffix for metric in CORE_METRICS for suffix in ("", "_pred")),
        "double",
    ),
)
PROVINCE_PREDICTION = _derived(
    "province_prediction",
    _STATION_KEY,
    {
        "province": "string",
        "province_index": "int",
        "in_training": "boolean",
        "smoothing": "int",
        "prediction": "int",
        "predicted_province": "string",
    },
)

_EVENT_COLUMNS = {"event_time": "timestamp", "place": "string"} | columns_of_type(
    ["magnitude", "depth", "latitude", "longitude"], "double"
)
_QUAKE_SORT_KEYS = (
    utc_date("time_ms"),
    "quadrant_x",
    "quadrant_y",
    "time_ms",
    "event_id",
)
EARTHQUAKE = _ingested(
    "earthquake",
    {"event_id": "string"},
    _EVENT_COLUMNS
    | {"quadrant_x": "int", "quadrant_y": "int", "quadrant": "string"}
    | {"time_ms": "bigint", "geojson": "string"},
    dated_by="time_ms",
    sort_by=_QUAKE_SORT_KEYS,
    cluster_by=_QUAKE_SORT_KEYS,
    is_indexed=True,
    rows_per_file=200_000,
)
QUAKE_CHANGES = _derived(
    "quake_changes",
    {"change_date": "date", "event_id": "string"},
    {
        "outcome": "string",
        **_EVENT_COLUMNS,
        "previous": f"struct<{to_ddl_schema(_EVENT_COLUMNS)}>",
    },
    dated_by="change_date",
)

GTFS_AGENCY = _ingested(
    "gtfs_agency",
    {"feed_id": "bigint", "agency_id": "string"},
    columns_of_type(["agency_url", "agency_name", "agency_timezone"], "string"),
)
GTFS_CALENDAR = _ingested(
    "gtfs_calendar",
    {"feed_id": "bigint", "service_id": "string"},
    columns_of_type(feeds.WEEKDAYS, "boolean")
    | {"start_date": "date", "end_date": "date"},
)
GTFS_CALENDAR_DATES = _ingested(
    "gtfs_calendar_dates",
    {"feed_id": "bigint", "service_id": "string", "exception_date": "date"},
    {"exception_type": "int"},
)
GTFS_STOPS = _ingested(
    "gtfs_stops",
    {"feed_id": "bigint", "stop_id": "string"},
    {
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
        "location_type": "int",
    },
)
GTFS_ROUTES = _ingested(
    "gtfs_routes",
    {"feed_id": "bigint", "route_id": "string"},
    {"agency_id": "string", "route_type": "int"}
    | columns_of_type(["route_short_name", "route_long_name"], "string"),
)
GTFS_TRIPS = _ingested(
    "gtfs_trips",
    {"feed_id": "bigint", "trip_id": "string"},
    columns_of_type(
        ["route_id", "service_id", "service_source", "trip_headsign"], "string"
    ),
)
GTFS_STOP_TIMES = _ingested(
    "gtfs_stop_times",
    {"feed_id": "bigint", "trip_id": "string", "stop_order": "int"},
    {
        "stop_sequence": "int",
        "stop_id": "string",
        "arrival_s": "int",
        "departure_s": "int",
    }
    | {"stop_headsign": "string"}
    | columns_of_type(["pickup_type", "drop_off_type", "timepoint"], "int"),
)

_GTFS_FIELD_KEY = {
    "file_name": "string",
    "load_seq": ARRIVAL_ORDER,
    "column_name": "string",
}
GTFS_ORPHANS = _derived(
    "gtfs_orphans", _GTFS_FIELD_KEY | {"feed_id": "bigint"}, {"missing_id": "string"}
)
GTFS_SKIPPED_LINES = _derived(
    "gtfs_skipped_lines",
    _GTFS_FIELD_KEY | {"feed_id": "bigint"},
    {"value": "string", "problem": "string"},
)
GTFS_UPLOAD_LEDGER = _derived(
    "gtfs_upload_ledger",
    {"upload": "string"},
    {"feed_id": "bigint", "outcome": "string"}
    | columns_of_type(["lines_read", "lines_skipped", "rows_stored"], "bigint")
    | {"reason": "string"},
)
SKIPPED_FILES = _derived(
    "skipped_files", {"source": "string", "file_name": "string"}, {}
)

TABLES_BY_NAME = {
    table.name: table
    for table in (
        *(STATION, STATION_DIRECTORY, DAILY, CLEAN_DAILY, MONTHLY, STATION_LIMITS),
        *(
            METRIC_SERIES,
            LATEST_OBSERVATION,
            LINEAR_MODEL,
            REGRESSION_REPORT,
            PROVINCE_PREDICTION,
        ),
        *(EARTHQUAKE, QUAKE_CHANGES),
        *(
            GTFS_AGENCY,
            GTFS_CALENDAR,
            GTFS_CALENDAR_DATES,
            GTFS_STOPS,
            GTFS_ROUTES,
            GTFS_TRIPS,
        ),
        *(
            GTFS_STOP_TIMES,
            GTFS_ORPHANS,
            GTFS_SKIPPED_LINES,
            GTFS_UPLOAD_LEDGER,
            SKIPPED_FILES,
        ),
    )
}
