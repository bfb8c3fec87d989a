"""Ingestion and backfill jobs for the earthquake table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.times import date_literal
from geoloom.operators.quakes import catalogue, changes
from geoloom.operators.versions import filter_by_landing_time
from geoloom.plans import defaults
from geoloom.plans.quakes import recipes
from geoloom.plans.workspace import Workspace
from geoloom.sources import feeds
from geoloom.storage import tables
from geoloom.storage.scratch import materialize


def ingest_earthquakes(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    landed_since: date | None = None,
) -> DataFrame:
    """Upsert landed GeoJSON features into the earthquake table, overwriting revised events."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    features = filter_by_landing_time(
        workspace.landing.read(feeds.QUAKE_FEATURES), landed_since, None
    )
    return workspace.upsert(tables.EARTHQUAKE, catalogue.parse_features(features)).drop(
        "load_seq"
    )


def daily_quake_changes(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Upsert the daily catalogue snapshot into the earthquake table and report the changes.

    The landing directory should contain only that snapshot, in one or more files. The last valid
    feature for each event overwrites the entire stored row; no rows are deleted. New and updated
    events are logged in ``quake_changes`` under ``today``. The change log is written first to make
    the job idempotent: a rerun, even after an interruption, gives the same table, log and report.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    warehouse = workspace.warehouse
    date_expr = date_literal(today)
    snapshot_df = materialize(
        catalogue.parse_features(workspace.landing.read(feeds.QUAKE_FEATURES))
    )
    existing_df = warehouse.matching(tables.EARTHQUAKE, snapshot_df.select("event_id"))
    change_log = warehouse.read(tables.QUAKE_CHANGES, today.year, today.year)
    diff_df = changes.detect_changes(
        snapshot_df, existing_df, change_log.filter(f"change_date = {date_expr}")
    )
    diff_df = materialize(diff_df.selectExpr(f"{date_expr} AS change_date", "*"))

    keys_to_replace = diff_df.select(*tables.QUAKE_CHANGES.key)
    changed_df = diff_df.filter("outcome <> 'unchanged'")
    warehouse.replace_groups(tables.QUAKE_CHANGES, keys_to_replace, changed_df)
    warehouse.upsert(tables.EARTHQUAKE, snapshot_df, force=True)
    return changes.with_outcomes(warehouse.read(tables.EARTHQUAKE), diff_df)


def backfill_grid_cells(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill missing grid cells for stored events, leaving all other values unchanged."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    cells = catalogue.compute_missing_grid_cells(workspace.stored(recipes.earthquakes))
    workspace.warehouse.update_columns(tables.EARTHQUAKE, cells)
    return workspace.warehouse.read(tables.EARTHQUAKE).drop(
        "time_ms", "geojson", "load_seq"
    )
