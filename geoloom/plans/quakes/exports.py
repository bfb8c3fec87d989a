"""Jobs that export earthquakes as maps, JSON records and NGSI entities.

Each job overwrites the export of the same name.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.times import utc_date
from geoloom.operators import ngsi
from geoloom.operators.ordering import with_global_row_number
from geoloom.operators.quakes import catalogue, search, shapes
from geoloom.operators.quakes.catalogue import TIME_ORDER
from geoloom.operators.quakes.search import Box
from geoloom.plans import defaults
from geoloom.plans.defaults import Period
from geoloom.plans.quakes import recipes
from geoloom.plans.workspace import Workspace
from geoloom.storage.scratch import materialize


def quake_circles_kml(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = defaults.QUAKE_YEAR,
    box: Box | None = defaults.NORTH_AMERICA,
    approximate: bool = False,
) -> DataFrame:
    """Export earthquakes in a period and bounding box as circles sized and coloured by magnitude.

    With ``approximate``, the bounding box is expanded to cover the grid cells it intersects.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    spatial_filter = search.near_box if approximate else search.in_box
    circles = materialize(
        shapes.circles(
            spatial_filter(recipes.get_events_between(workspace, *period), box)
        )
    )
    workspace.export_map("quake_circles_kml", circles, shapes.CIRCLE_LAYER)
    return circles.select(*shapes.CIRCLE_COLUMNS)


def quake_rings(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = defaults.QUAKE_YEAR,
    box: Box | None = defaults.NORTH_AMERICA,
) -> DataFrame:
    """Export a map with ten concentric rings per matching earthquake and return their bounds."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    rings = materialize(
        shapes.ripples(
            search.in_box(recipes.get_events_between(workspace, *period), box)
        )
    )
    workspace.export_map("quake_rings", rings, shapes.RIPPLE_LAYER)
    return shapes.ripple_bounds(rings)


def quake_heatmap_kmz(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = defaults.QUAKE_YEAR,
) -> DataFrame:
    """Export all earthquakes in a period as a KMZ heat map of translucent discs."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    return _export_heat_map(
        workspace, "quake_heatmap_kmz", recipes.get_events_between(workspace, *period)
    )


def last_week_heatmap_kmz(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Export the past week's earthquakes as a KMZ heat map of translucent discs."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    return _export_heat_map(
        workspace,
        "last_week_heatmap_kmz",
        recipes.get_last_week_events(workspace, today),
    )


def last_week_quakes_kmz(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    today: date = defaults.TODAY,
    count: int = defaults.WEEKLY_QUAKES,
) -> DataFrame:
    """Export the past week's first ``count`` earthquakes to KMZ as circles, numbered from 1."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    earliest_events = recipes.earliest(
        recipes.get_last_week_events(workspace, today), count
    )
    circles = with_global_row_number(
        shapes.circles(earliest_events), TIME_ORDER, "quake_no", first=1
    )
    workspace.export_map(
        "last_week_quakes_kmz", circles, shapes.CIRCLE_LAYER, zipped=True
    )
    return circles.selectExpr(
        *shapes.CIRCLE_COLUMNS, "int(quake_no) AS quake_no", "event_time"
    )


def write_kml_shards(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    zipped: bool = False,
) -> DataFrame:
    """Export the full catalogue as one KML document per year and grid cell, and return a manifest."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    shard_expr = (
        f"concat_ws('_', 'quakes', year({utc_date('time_ms')}), quadrant_x, quadrant_y)"
    )
    placemarks = workspace.rows(recipes.earthquakes).selectExpr(
        *TIME_ORDER, "place", "longitude", "latitude", f"{shard_expr} AS shard"
    )
    manifest = workspace.export_maps(
        "write_kml_shards", materialize(placemarks), shapes.PIN_LAYER, "shard", zipped
    )
    shard_key_parts = enumerate(("event_year", "quadrant_x", "quadrant_y"), start=2)
    return manifest.selectExpr(
        *(
            f"int(split_part(document, '_', {position})) AS {column}"
            for position, column in shard_key_parts
        ),
        "row_count AS placemark_count",
        "first_label AS first_event_id",
        "last_label AS last_event_id",
        "file_path",
        "size_bytes",
    )


def export_quakes_json(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the full catalogue as JSON records, sorted by event time and indexed consecutively."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    records = catalogue.to_json_records(workspace.rows(recipes.earthquakes))
    workspace.export_lines("export_quakes_json", records, "json_record")
    return records


def export_ngsi_earthquakes(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export every earthquake as an NGSI v2 entity, one per line."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    entities = ngsi.build_earthquake_entities(workspace.settled(recipes.earthquakes))
    workspace.export_lines("export_ngsi_earthquakes", entities, "entity")
    return entities


def _export_heat_map(workspace: Workspace, name: str, events: DataFrame) -> DataFrame:
    discs = materialize(shapes.discs(events))
    workspace.export_map(name, discs, shapes.DISC_LAYER, zipped=True)
    return discs.select(*shapes.DISC_COLUMNS)
