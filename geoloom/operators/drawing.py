"""Shared map rendering utilities: layers, styles and ring outlines."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from geoloom.functions.geo import EARTH_RADIUS_M

# KML colours, written as alpha, blue, green, red.
COLOURS = {
    "red": "ff0000ff",
    "green": "ff008000",
    "blue": "ffff0000",
    "orange": "ff00a5ff",
    "white": "ffffffff",
}

# Target number of a map's placemarks per rendering task, roughly 10 MB of KML.
POINTS_PER_TASK = 20_000
RINGS_PER_TASK = 5_000
SOLIDS_PER_TASK = 500

# Ring vertices are written with a precision of about one centimetre.
OUTLINE_DECIMALS = 7

# Each ring expands from three numbers to kilobytes, so limit the vertices processed per slice.
VERTICES_AT_ONCE = 25_000


@dataclass(frozen=True)
class Style:
    """A shared KML style that a document's placemarks reference by ``name``."""

    name: str
    colour: str = COLOURS["white"]
    line_width: int = 1
    filled: bool = True
    icon_scale: int = 1

    def element(self) -> str:
        """Return the KML ``Style`` element."""
        colour = f"<color>{self.colour}</color>"
        return (
            f'<Style id="{self.name}">'
            f"<IconStyle><scale>{self.icon_scale}</scale></IconStyle>"
            f"<LabelStyle>{colour}</LabelStyle>"
            f"<LineStyle>{colour}<width>{self.line_width}</width></LineStyle>"
            f"<PolyStyle>{colour}<fill>{int(self.filled)}</fill></PolyStyle>"
            "<BalloonStyle><text><![CDATA[<pre>$[description]</pre>]]></text></BalloonStyle>"
            "</Style>"
        )


@dataclass(frozen=True)
class Layer:
    """Map rendering configuration for one type of row.

    ``draw`` appends a ``placemark`` column. It runs only after the rows have been sorted by
    ``order`` and partitioned across the write tasks, so the large KML strings are never shuffled.
    """

    draw: Callable[[DataFrame], DataFrame]
    order: Sequence[str]
    rows_per_task: int
    styles: Sequence[Style] = ()


def with_outline(
    rows: DataFrame, lat: str, lon: str, radius_m: str, num_vertices: int
) -> DataFrame:
    """Append ``outline``: the closed ring around each point, as ``lon,lat lon,lat ...`` text.

    The vertices match :func:`geoloom.functions.geo.ring_vertex`. They are computed and
    formatted on slices of Arrow batches, which is about four times as fast as Spark's interpreted
    array functions.
    """

    @arrow_udf("string")
    def compute_outline(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        slice_size = max(1, VERTICES_AT_ONCE // num_vertices)
        for batch in batches:
            for start in range(0, len(batch[0]), slice_size):
                yield _ring_text(
                    *(values.slice(start, slice_size) for values in batch), num_vertices
                )

    return rows.withColumn(
        "outline", compute_outline(expr(lat), expr(lon), expr(radius_m))
    )


def _ring_text(
    lats: pa.Array, lons: pa.Array, radii: pa.Array, num_vertices: int
) -> pa.Array:
    lat, lon, radius = (
        np.asarray(values, float)[:, None] for values in (lats, lons, radii)
    )
    lat = np.radians(lat)
    arc = radius / EARTH_RADIUS_M
    bearing = np.radians(
        360 * (np.arange(num_vertices + 1) % num_vertices) / num_vertices
    )
    northward = np.sin(arc) * np.cos(bearing)
    eastward = np.sin(arc) * np.sin(bearing)
    sin_vertex_lat = np.sin(lat) * np.cos(arc) + np.cos(lat) * northward
    delta_lon = np.arctan2(
        eastward, np.cos(lat) * np.cos(arc) - np.sin(lat) * northward
    )
    axes = (lon + np.degrees(delta_lon) + 180) % 360 - 180, np.degrees(
        np.arcsin(sin_vertex_lat.clip(-1, 1))
    )
    axis_strings = (
        pa.array(axis.round(OUTLINE_DECIMALS).ravel()).cast(pa.string())
        for axis in axes
    )
    offsets = np.arange(len(lats) + 1, dtype=np.int32) * (num_vertices + 1)
    coordinates = pa.ListArray.from_arrays(
        offsets, pc.binary_join_element_wise(*axis_strings, ",")
    )
    return pc.binary_join(coordinates, " ")
