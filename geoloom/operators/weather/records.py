"""Parse raw weather feeds into typed rows, deduplicated by key."""

from pyspark.sql import DataFrame

from geoloom.functions import parsing
from geoloom.functions.expressions import columns
from geoloom.operators.joins import look_up
from geoloom.operators.versions import get_latest_per_key
from geoloom.sources import feeds

STATION_DAY_KEY = ["station_id", "measure_date"]


def parse_stations(inventory: DataFrame) -> DataFrame:
    """Parse each station's latest inventory entry, converting coordinates to decimal degrees."""
    return get_latest_per_key(
        inventory.filter("indicativo <> ''"), ["indicativo"]
    ).selectExpr(
        "indicativo AS station_id",
        "nombre AS name",
        "provincia AS province",
        "indsinop",
        f"{parsing.dms_degrees('latitud')} AS latitude",
        f"{parsing.dms_degrees('longitud')} AS longitude",
        f"{parsing.whole_number('altitud')} AS altitude",
        "load_seq",
    )


def filter_known_stations(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep records whose station is in ``stations``, which must be unique by ``station_id``."""
    return records.join(stations.select("station_id"), "station_id")


def parse_daily(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Parse the latest record per known station and valid date. Malformed numbers become null."""
    latest = _get_latest_known_records(records, stations, parsing.iso_date("fecha"))
    value_exprs = _build_value_exprs(
        feeds.DAILY_NUMERIC_FIELDS, feeds.DAILY_STRING_FIELDS
    )
    return latest.selectExpr(*STATION_DAY_KEY, *value_exprs, "load_seq")


def parse_monthly(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Parse the latest summary per known station and month or year.

    Months are dated on their second day and years on January 1, so their keys never collide.
    Any period number outside 1 to 12 denotes the annual summary.
    """
    year = "try_cast(substr(fecha, 1, 4) AS int)"
    period = "try_cast(substr(fecha, 6) AS int)"
    is_valid_period = parsing.matches("fecha", r"(?!0000)\d{4}-\d\d?")
    period_date = (
        f"CASE WHEN NOT {is_valid_period} THEN NULL "
        f"WHEN {period} >= 1 AND {period} <= 12 THEN make_date({year}, {period}, 2) "
        f"ELSE make_date({year}, 1, 1) END"
    )
    latest = _get_latest_known_records(records, stations, period_date)
    value_exprs = _build_value_exprs(
        feeds.MONTHLY_NUMERIC_FIELDS, feeds.MONTHLY_STRING_FIELDS
    )
    is_annual = "day(measure_date) = 1 AS is_annual"
    return latest.selectExpr(*STATION_DAY_KEY, is_annual, *value_exprs, "load_seq")


def audit_daily(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Count raw daily records by ingestion outcome for each landing date."""
    deliveries = (
        records.selectExpr(
            "indicativo AS station_id",
            "fecha",
            "date(landed_at) AS landed_date",
            "load_seq",
        )
        .groupBy("station_id", "fecha", "landed_date")
        .agg(
            *columns(
                "count(*) AS row_count",
                "count(DISTINCT load_seq) AS record_count",
                "max(load_seq) AS newest",
            )
        )
    )
    # Each (station, date) window now has one row per landing date, regardless of duplicates.
    flagged = deliveries.selectExpr(
        "*",
        f"{parsing.iso_date('fecha')} IS NOT NULL AS is_dated",
        "int(newest = max(newest) OVER (PARTITION BY station_id, fecha)) AS winners",
    )
    flagged = look_up(
        flagged, stations.selectExpr("station_id", "true AS is_known"), ["station_id"]
    )
    return flagged.groupBy("landed_date").agg(
        *columns(
            "sum(row_count) AS rows_read",
            "sum(row_count - record_count) AS repeated_rows",
            "sum(if(is_known, 0, record_count)) AS unknown_station",
            "sum(if(is_known AND NOT is_dated, record_count, 0)) AS bad_date",
            "sum(if(is_known AND is_dated, record_count - winners, 0)) AS superseded",
            "sum(if(is_known AND is_dated, winners, 0)) AS rows_stored",
        )
    )


def _get_latest_known_records(
    records: DataFrame, stations: DataFrame, date_expr: str
) -> DataFrame:
    valid_records = records.selectExpr(
        "indicativo AS station_id", f"{date_expr} AS measure_date", "*"
    ).filter("station_id <> '' AND measure_date IS NOT NULL")
    return filter_known_stations(
        get_latest_per_key(valid_records, STATION_DAY_KEY), stations
    )


def _build_value_exprs(
    numeric_fields: dict[str, str], string_fields: dict[str, str]
) -> list[str]:
    return [
        *(
            f"{parsing.comma_number(field)} AS {column}"
            for column, field in numeric_fields.items()
        ),
        *(f"{field} AS {column}" for column, field in string_fields.items()),
    ]
