"""Warehouse maintenance jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geoloom.operators.versions import union_all
from geoloom.plans.models import recipes as models
from geoloom.plans.quakes import recipes as quakes
from geoloom.plans.transit import recipes as transit
from geoloom.plans.weather import recipes as weather
from geoloom.plans.workspace import Workspace
from geoloom.session import run_concurrently
from geoloom.storage import tables

# Tables to count, grouped into build stages. Each stage depends only on earlier stages.
_COUNTED = (
    (weather.stations, weather.daily, weather.monthly),
    (weather.cleaned, quakes.earthquakes),
    (weather.limits, models.held_out_report, models.province_predictions),
)


def table_counts(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    stored_only: bool = False,
) -> DataFrame:
    """Return row counts for the weather, model result and earthquake tables.

    Missing tables are built first. With ``stored_only``, nothing is written and they count as 0.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    counts = []
    for stage in _COUNTED:
        if not stored_only:
            run_concurrently(
                spark, *(partial(workspace.stored, definition) for definition in stage)
            )
        for table in (definition.table for definition in stage):
            name_expr = f"'{table.name}' AS table_name"
            counts.append(
                workspace.warehouse.read(table).selectExpr(
                    name_expr, "count(*) AS row_count"
                )
            )
    return union_all(counts)


def read_table(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    name: str = tables.STATION.name,
) -> DataFrame:
    """Read a warehouse table by name."""
    (table,) = _resolve_tables([name])
    return Workspace(spark, landing_dir, warehouse_dir).warehouse.read(table)


def compact_table(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    name: str = tables.DAILY.name,
) -> DataFrame:
    """Compact a table into files that are range-partitioned by date or key.

    This merges the small files created by streaming writes. Subsequent lookups and upserts only
    touch the few files that contain the relevant stations, cells or feeds.
    """
    (table,) = _resolve_tables([name])
    warehouse = Workspace(spark, landing_dir, warehouse_dir).warehouse
    warehouse.compact(table)
    return warehouse.read(table)


def list_unused_table_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """List unreferenced data files for the given tables (all tables by default).

    The files are safe to delete when no job is running.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    selected = _resolve_tables(tables.TABLES_BY_NAME if names is None else names)
    files = [
        (table.name, path)
        for table in selected
        for path in workspace.warehouse.unused_files(table)
    ]
    if tables.GTFS_STOP_TIMES in selected:
        stale_files = transit.get_timetable_copy(workspace).unused_files()
        files += [(tables.GTFS_STOP_TIMES.name, path) for path in stale_files]
    return spark.createDataFrame(files, "table_name string, file_path string")


def list_unused_export_runs(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the directories of superseded or failed export runs.

    The directories are safe to delete when no job is running.
    """
    runs = Workspace(spark, landing_dir, warehouse_dir).warehouse.unused_runs()
    return spark.createDataFrame(runs, "export_name string, folder string")


def drop_tables(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    names: Sequence[str] = (),
) -> DataFrame:
    """Drop the given tables so later jobs rebuild them, and list their unreferenced files."""
    warehouse = Workspace(spark, landing_dir, warehouse_dir).warehouse
    for table in _resolve_tables(names):
        warehouse.drop(table)
    return list_unused_table_files(
        spark, landing_dir, warehouse.folder.path, names=names
    )


def _resolve_tables(names: Sequence[str]) -> list[tables.Table]:
    if unknown := set(names) - set(tables.TABLES_BY_NAME):
        raise ValueError(
            f"no such tables: {sorted(unknown)}; there are {sorted(tables.TABLES_BY_NAME)}"
        )
    return [tables.TABLES_BY_NAME[name] for name in names]
