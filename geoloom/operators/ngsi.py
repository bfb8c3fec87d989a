"""Build NGSI v2 entities, the JSON payloads accepted by a context broker.

Each function returns an ``entity`` JSON string along with the same values as flat columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from geoloom.functions.expressions import (
    all_not_null,
    json_object,
    literal,
    named_struct,
)
from geoloom.functions.times import utc_date
from geoloom.metrics import CORE_METRICS

MEASUREMENT_METRICS = (*CORE_METRICS, "wind_med_vel")


def build_station_entities(stations: DataFrame) -> DataFrame:
    """Build ``Station`` entities. The location is a GeoJSON point, or null if a coordinate is missing."""
    string_cols = ("name", "indsinop", "province")
    has_coordinates = all_not_null(["longitude", "latitude"])
    df = stations.selectExpr(
        "station_id AS entity_id",
        "'Station' AS entity_type",
        *string_cols,
        f"if({has_coordinates}, longitude, NULL) AS longitude",
        f"if({has_coordinates}, latitude, NULL) AS latitude",
    )
    point = named_struct(
        {"type": "'Point'", "coordinates": "array(longitude, latitude)"}
    )
    attributes = {name: (name, "string") for name in string_cols}
    attributes["location"] = (f"if({has_coordinates}, {point}, NULL)", "geo:json")
    return _with_entity(df, attributes)


def build_measurement_entities(daily_df: DataFrame) -> DataFrame:
    """Build one ``Measurement`` entity per station and day. Null metrics default to 0."""
    df = daily_df.selectExpr(
        "concat(station_id, '-', string(measure_date)) AS entity_id",
        "'Measurement' AS entity_type",
        "string(measure_date) AS date_text",
        *(f"coalesce({metric}, 0D) AS {metric}" for metric in MEASUREMENT_METRICS),
    )
    metric_attributes = {metric: (metric, "float") for metric in MEASUREMENT_METRICS}
    return _with_entity(df, {"date": ("date_text", "date"), **metric_attributes})


def build_earthquake_entities(quakes: DataFrame) -> DataFrame:
    """Build ``Earthquake`` entities. Nulls, even in ``place``, are serialised as the number 0."""
    numeric_cols = ("depth", "latitude", "longitude", "magnitude")
    df = quakes.selectExpr(
        "event_id AS entity_id",
        "'Earthquake' AS entity_type",
        f"replace(string({utc_date('time_ms')}), '-', '/') AS fecha",
        "place",
        *(f"coalesce({name}, 0D) AS {name}" for name in numeric_cols),
        "time_ms",
    )
    attributes = {name: (name, "float") for name in numeric_cols}
    attributes["time"] = ("time_ms", "float")
    attributes["fecha"] = ("fecha", "date")
    attributes["place"] = (
        "coalesce(CAST(place AS variant), CAST(0 AS variant))",
        "string",
    )
    return _with_entity(df, attributes).fillna({"place": "0"})


def _with_entity(df: DataFrame, attributes: Mapping[str, tuple[str, str]]) -> DataFrame:
    fields = {
        name: named_struct({"value": value_expr, "type": literal(ngsi_type)})
        for name, (value_expr, ngsi_type) in attributes.items()
    }
    entity = json_object({"id": "entity_id", "type": "entity_type", **fields})
    return df.selectExpr("*", f"{entity} AS entity")
