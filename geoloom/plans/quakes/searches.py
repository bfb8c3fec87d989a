"""Jobs that query the stored earthquake table. Results are sorted by event time, ascending."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from geoloom.operators.ordering import with_global_row_number
from geoloom.operators.quakes import search
from geoloom.operators.quakes.search import Box, CellRange
from geoloom.plans import defaults
from geoloom.plans.defaults import Period
from geoloom.plans.quakes import recipes
from geoloom.plans.workspace import Workspace


def quakes_since(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = defaults.RECENT_MONTHS.first,
    box: Box | None = defaults.NORTH_AMERICA,
) -> DataFrame:
    """Find earthquakes in a bounding box on or after ``since``, indexed from 0 by event time."""
    events = _read_events_in_period(Workspace(spark, landing_dir, warehouse_dir), since)
    return with_global_row_number(
        search.listed(search.in_box(events, box)), search.LISTED_ORDER, "row_index"
    )


def quakes_interval(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = defaults.RECENT_MONTHS,
    box: Box | None = defaults.DATE_LINE,
    include_end_day: bool = False,
) -> DataFrame:
    """Find earthquakes during ``period`` in a bounding box, which may cross the antimeridian."""
    events = _read_events_in_period(
        Workspace(spark, landing_dir, warehouse_dir), *period, include_end_day
    )
    return search.listed_by_time(search.in_box(events, box))


def quakes_since_grid(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = defaults.RECENT_MONTHS.first,
    cells: CellRange | None = defaults.WEST_PACIFIC_CELLS,
) -> DataFrame:
    """Find earthquakes in a range of grid cells on or after ``since``."""
    events = _read_events_in_period(Workspace(spark, landing_dir, warehouse_dir), since)
    return search.listed_by_time(search.in_cells(events, cells))


def quakes_interval_grid(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = defaults.QUAKE_YEAR,
    cells: CellRange | None = defaults.NORTH_AMERICA_CELLS,
    include_end_day: bool = False,
) -> DataFrame:
    """Find earthquakes during ``period`` in a range of grid cells."""
    events = _read_events_in_period(
        Workspace(spark, landing_dir, warehouse_dir), *period, include_end_day
    )
    return search.listed_by_time(search.in_cells(events, cells))


def quakes_approx_box(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = defaults.QUAKE_YEAR,
    box: Box | None = defaults.AZORES_TO_LEVANT,
    include_end_day: bool = False,
) -> DataFrame:
    """Find earthquakes during ``period`` in all grid cells that intersect a bounding box."""
    events = _read_events_in_period(
        Workspace(spark, landing_dir, warehouse_dir), *period, include_end_day
    )
    return search.listed_by_time(search.near_box(events, box))


def quakes_last_week(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    today: date = defaults.TODAY,
) -> DataFrame:
    """List all earthquakes since midnight seven days before ``today``."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    return search.listed_by_time(recipes.get_last_week_events(workspace, today))


def _read_events_in_period(
    workspace: Workspace,
    since: date,
    until: date | None = None,
    include_end_day: bool = False,
) -> DataFrame:
    events = workspace.stored(recipes.earthquakes, since.year, until and until.year)
    return search.in_period(events, since, until, include_end_day)
