"""Streaming versions of the batch load jobs.

Each micro-batch goes through the same operators as a batch load and is upserted by ``load_seq``.
There is no watermark, because corrections must apply however late they arrive, and replaying a
batch is idempotent. Progress and state are checkpointed in the warehouse, so a restarted job
resumes with the files that it has not finished.

Daily records are validated against all stations that are stored or have landed at that point.

A job returns its table once all available files are processed. With ``every_seconds`` it keeps
running and polls for new files at that interval.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geoloom.operators.models import regression
from geoloom.operators.quakes import catalogue
from geoloom.operators.weather import cleaning, observations, records, summaries
from geoloom.plans.weather import recipes as weather
from geoloom.plans.workspace import Workspace
from geoloom.session import run_concurrently
from geoloom.sources import feeds
from geoloom.storage import tables
from geoloom.storage.scratch import materialize
from geoloom.storage.warehouse import Warehouse
from geoloom.streaming.following import StreamingQueryGroup

FILES_PER_BATCH = 1000


def stream_daily_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert records into the daily table as new files arrive."""
    workspace = Workspace(spark, landing_dir, warehouse_dir)

    def upsert_batch(batch_df: DataFrame) -> None:
        daily_df = records.parse_daily(batch_df, weather.get_known_stations(workspace))
        workspace.warehouse.upsert(tables.DAILY, daily_df)

    with StreamingQueryGroup(workspace, files_per_batch, every_seconds) as streams:
        streams.load_batches("daily_ingest", feeds.DAILY_RECORDS, upsert_batch)
    return workspace.warehouse.read(tables.DAILY).drop("load_seq")


def stream_quake_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert GeoJSON features into the earthquake table as they arrive.

    Earlier versions are looked up in the table's key index, so a batch reads only the index pages
    and data files that contain its IDs, regardless of how much history is stored.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)

    def upsert_batch(batch_df: DataFrame) -> None:
        workspace.warehouse.upsert(
            tables.EARTHQUAKE, catalogue.parse_features(batch_df)
        )

    with StreamingQueryGroup(workspace, files_per_batch, every_seconds) as streams:
        streams.load_batches("quake_ingest", feeds.QUAKE_FEATURES, upsert_batch)
    return workspace.warehouse.read(tables.EARTHQUAKE).drop("load_seq")


def stream_latest_observation(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of each station's latest reading from out-of-order observations.

    Spark's state store holds one reading per station, and each batch upserts only the readings
    that changed. For many stations, configure the session to use the RocksDB state store.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)
    upsert_batch = partial(workspace.warehouse.upsert, tables.LATEST_OBSERVATION)
    with StreamingQueryGroup(workspace, files_per_batch, every_seconds) as streams:
        raw_df = streams.rows("observation_files", feeds.STATION_OBSERVATIONS)
        updates_df = observations.newest_changes(observations.parse_readings(raw_df))
        streams.publish_changes("newest_readings", updates_df, upsert_batch)
    return workspace.warehouse.read(tables.LATEST_OBSERVATION).drop("load_seq")


def stream_refresh_derived(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert daily records as they arrive and refresh derived tables for the affected stations.

    Only the buckets of those stations are read and rewritten. Returns the station limits table.
    """
    workspace = Workspace(spark, landing_dir, warehouse_dir)

    def process_batch(batch_df: DataFrame) -> None:
        daily_df = records.parse_daily(batch_df, weather.get_known_stations(workspace))
        _, affected_stations_df = run_concurrently(
            spark,
            lambda: workspace.warehouse.upsert(tables.DAILY, daily_df),
            lambda: materialize(
                batch_df.selectExpr("indicativo AS station_id").distinct()
            ),
        )
        _refresh_stations(workspace.warehouse, affected_stations_df)

    with StreamingQueryGroup(workspace, files_per_batch, every_seconds) as streams:
        streams.load_batches("refresh_derived", feeds.DAILY_RECORDS, process_batch)
    return workspace.warehouse.read(tables.STATION_LIMITS)


def _refresh_stations(warehouse: Warehouse, stations: DataFrame) -> None:
    """Recompute derived rows from each station's full history, as new values change its means."""
    history_df = warehouse.matching(tables.DAILY, stations)
    refresh = partial(warehouse.replace_groups, groups=stations)
    cleaned_df = refresh(
        tables.CLEAN_DAILY,
        rows=cleaning.impute_missing_values(history_df.drop("load_seq")),
    )
    run_concurrently(
        cleaned_df.sparkSession,
        lambda: refresh(
            tables.STATION_LIMITS, rows=summaries.compute_limits(cleaned_df)
        ),
        lambda: refresh(tables.LINEAR_MODEL, rows=regression.tune(cleaned_df)),
    )
