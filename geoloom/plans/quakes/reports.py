"""Jobs that describe and summarise earthquakes."""

from pyspark.sql import DataFrame, SparkSession

from geoloom.operators.quakes import shapes, summaries
from geoloom.plans import defaults
from geoloom.plans.defaults import Period
from geoloom.plans.quakes import recipes
from geoloom.plans.workspace import Workspace


def describe_quakes(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each earthquake's formatted timestamps, magnitude class, detail URL and pop-up text."""
    events = Workspace(spark, landing_dir, warehouse_dir).rows(recipes.earthquakes)
    return summaries.describe(events).select(
        "event_id",
        "detail_url",
        "display_time",
        "kml_time",
        "magnitude_class",
        "description",
    )


def quake_heat_points(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = defaults.QUAKE_YEAR,
) -> DataFrame:
    """Return weighted points for a global heat map of the earthquakes in a period."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    return shapes.heat_points(recipes.get_events_between(workspace, *period))


def buffer_points(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    vertices: int = shapes.DISC_VERTICES,
) -> DataFrame:
    """Return the vertices of a closed buffer ring around each earthquake, sized by magnitude."""
    events = Workspace(spark, landing_dir, warehouse_dir).rows(recipes.earthquakes)
    rings = shapes.ring_vertices(shapes.discs(events), vertices)
    return rings.select("event_id", "vertex_no", "radius_m", "lat", "lon")


def quake_cell_summary(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return counts by magnitude class and the strongest earthquake per month and grid cell."""
    events = Workspace(spark, landing_dir, warehouse_dir).rows(recipes.earthquakes)
    return summaries.by_month_and_cell(events)


def approx_cell_quantiles(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute approximate magnitude and depth quantiles per grid cell for scaling regional maps."""
    events = Workspace(spark, landing_dir, warehouse_dir).rows(recipes.earthquakes)
    return summaries.cell_quantiles(events)
