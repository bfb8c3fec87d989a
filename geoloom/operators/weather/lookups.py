"""Filter station data and join station attributes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from geoloom.functions.expressions import (
    all_not_null,
    json_object,
    literal,
    named_struct,
)
from geoloom.functions.times import date_literal, midnight_ms
from geoloom.metrics import TEMPERATURES
from geoloom.operators.ordering import with_global_row_number

LOCATION_COLUMNS = ("name", "province", "latitude", "longitude")


def filter_by_station(df: DataFrame, station_id: str | None) -> DataFrame:
    """Return rows that exactly match ``station_id``, or all rows if it is ``None``."""
    return (
        df if station_id is None else df.filter(f"station_id = {literal(station_id)}")
    )


def filter_by_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return rows dated between ``start_date`` and ``end_date``, inclusive."""
    return df.filter(
        f"measure_date BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
    )


def filter_by_date(df: DataFrame, target_date: date) -> DataFrame:
    """Return rows dated ``target_date``."""
    return df.filter(f"measure_date = {date_literal(target_date)}")


def filter_from_year(df: DataFrame, first_year: int | None) -> DataFrame:
    """Return rows from ``first_year`` onward, or all rows if it is ``None``."""
    if first_year is None:
        return df
    return df.filter(f"measure_date >= {date_literal(date(first_year, 1, 1))}")


def with_station_attributes(
    df: DataFrame, stations: DataFrame, attributes: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Left join station attributes without dropping or duplicating rows.

    There is no broadcast hint because the station table grows with the data. Spark decides
    whether to broadcast it based on its measured size.
    """
    return df.join(stations.select("station_id", *attributes), "station_id", "left")


def build_station_directory(stations: DataFrame) -> DataFrame:
    """Return all stations, numbered from 1 in order of name, province and ID."""
    directory = stations.select("station_id", *LOCATION_COLUMNS, "altitude")
    numbered = with_global_row_number(
        directory, ["name", "province", "station_id"], "list_no", first=1
    )
    return numbered.select("station_id", "list_no", *LOCATION_COLUMNS, "altitude")


def with_temperature_payload(station_days: DataFrame) -> DataFrame:
    """Add a JSON ``payload`` for mapping a day's temperatures, or null if any is missing."""
    payload = json_object(
        {
            "name": "name",
            "description": f"array({', '.join(TEMPERATURES)})",
            "coordinates": named_struct({"lat": "latitude", "lng": "longitude"}),
            "extra": "''",
        }
    )
    is_complete = all_not_null(TEMPERATURES)
    return station_days.selectExpr(
        "*", f"if({is_complete}, {payload}, NULL) AS payload"
    )


def build_chart_records(daily: DataFrame) -> DataFrame:
    """Add a zero-based ``row_index`` by date per station and serialize rows to ``json_record``."""
    fields = {"index": "row_index"} | {name: name for name in daily.columns}
    fields["measure_date"] = midnight_ms("measure_date")
    row_number_expr = (
        "row_number() OVER (PARTITION BY station_id ORDER BY measure_date)"
    )
    indexed = daily.selectExpr("*", f"{row_number_expr} - 1L AS row_index")
    return indexed.selectExpr("*", f"{json_object(fields)} AS json_record")
