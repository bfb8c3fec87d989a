"""Render a day's maximum, mean and minimum temperatures as adjacent 3D cylinders per station."""

from pyspark.sql import DataFrame

from geoloom.functions import geo, kml
from geoloom.functions.captions import two_decimals
from geoloom.functions.expressions import (
    all_not_null,
    literal,
    named_struct,
    format_template,
)
from geoloom.metrics import TEMPERATURES
from geoloom.operators.drawing import (
    COLOURS,
    SOLIDS_PER_TASK,
    Layer,
    Style,
    with_outline,
)
from geoloom.operators.ordering import repartition_for_fanout
from geoloom.operators.weather.markers import locate

# Colour of each cylinder, and its offset from the station in degrees on both axes.
KINDS = {"max": ("red", 0.025), "med": ("green", 0.0), "min": ("blue", -0.025)}
METRES_PER_DEGREE = 2000
LABEL_METRES_PER_DEGREE = 2200
RADIUS_M = 1000
VERTICES = 100

# A surface is a series of passes around the ring. Each pass lists the vertex altitudes emitted at
# each ring point: the body is a top rim, a wall drawn downward and upward, and a ground rim.
SURFACES = {
    "body": (("height_m + 10",), ("height_m", "0L"), ("0L", "height_m"), ("0L",)),
    "cap": (("height_m + 20",),),
}


def build_temperature_solids(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Build three solids for each station that has coordinates and all three temperatures.

    Heights use the temperature truncated to whole degrees. The value is first rounded to six
    decimals so that an imputed mean of 11.999999999 is treated as 12.
    """
    complete_records = locate(
        daily.filter(all_not_null(TEMPERATURES)), stations, *TEMPERATURES
    )
    kind_structs = (
        named_struct(
            {
                "kind": literal(kind),
                "color": literal(colour),
                "temperature": f"{kind}_temp",
                "shift": f"{offset}D",
            }
        )
        for kind, (colour, offset) in KINDS.items()
    )
    whole_degrees = "try_cast(round(temperature, 6) AS int)"
    return complete_records.selectExpr(
        "*", f"inline(array({', '.join(kind_structs)}))"
    ).selectExpr(
        "station_id",
        "kind",
        "concat(coalesce(name, ''), '-', kind) AS solid_name",
        "color",
        "temperature",
        "longitude + shift AS centre_lon",
        "latitude + shift AS centre_lat",
        f"{METRES_PER_DEGREE}L * {whole_degrees} AS height_m",
        f"{LABEL_METRES_PER_DEGREE}L * {whole_degrees} AS label_altitude_m",
    )


def explode_solid_vertices(solids: DataFrame) -> DataFrame:
    """Explode solids into one row per surface vertex, computing each ring point only once."""
    lat, lon = geo.ring_vertex(
        "centre_lat", "centre_lon", str(RADIUS_M), "point_no", VERTICES
    )
    vertex_structs = []
    for surface, passes in SURFACES.items():
        offset = 0
        for altitudes in passes:
            for index, altitude in enumerate(altitudes):
                vertex_no = f"{offset + index} + point_no * {len(altitudes)}"
                vertex = {
                    "surface": literal(surface),
                    "vertex_no": vertex_no,
                    "altitude_m": altitude,
                }
                vertex_structs.append(named_struct(vertex))
            offset += len(altitudes) * (VERTICES + 1)
    return (
        repartition_for_fanout(solids, ["station_id", "kind"])
        .selectExpr("*", f"explode(sequence(0, {VERTICES})) AS point_no")
        .selectExpr("*", f"{lon} AS lon", f"{lat} AS lat")
        .selectExpr("*", f"inline(array({', '.join(vertex_structs)}))")
        .select(
            "station_id", "kind", "surface", "vertex_no", "lon", "lat", "altitude_m"
        )
    )


def _extrude_outline_expr(altitudes: tuple[str, ...]) -> str:
    """Return a SQL expression that repeats each ``lon,lat`` of the outline at every altitude."""
    vertex_templates = ", ".join(
        format_template("$0,{altitude}", altitude=altitude) for altitude in altitudes
    )
    return f"regexp_replace(outline, '[^ ]+', concat_ws(' ', {vertex_templates}))"


def _with_placemark(solids: DataFrame) -> DataFrame:
    surfaces = (
        kml.polygon(
            f"concat_ws(' ', {', '.join(map(_extrude_outline_expr, passes))})",
            kml.EXTRUDED,
        )
        for passes in SURFACES.values()
    )
    solid = kml.placemark(
        kml.multi_geometry(*surfaces), name="solid_name", style="color"
    )
    label = kml.placemark(
        kml.point(
            kml.position("centre_lon", "centre_lat", "label_altitude_m"),
            kml.ABOVE_GROUND,
        ),
        name=format_template("{value} °C", value=two_decimals("temperature")),
        style="color",
    )
    outlined = with_outline(solids, "centre_lat", "centre_lon", str(RADIUS_M), VERTICES)
    return outlined.selectExpr("*", f"concat({solid}, {label}) AS placemark")


SOLID_LAYER = Layer(
    _with_placemark,
    ("station_id", "kind"),
    SOLIDS_PER_TASK,
    [Style(colour, COLOURS[colour], icon_scale=0) for colour, _ in KINDS.values()],
)
