"""Jobs that ingest landed weather data and refresh the derived tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from geoloom.operators import versions
from geoloom.operators.weather import cleaning, lookups, observations, records
from geoloom.plans import defaults
from geoloom.plans.models.recipes import linear_models
from geoloom.plans.weather import recipes
from geoloom.plans.workspace import Workspace
from geoloom.session import run_concurrently
from geoloom.sources import feeds
from geoloom.storage import tables
from geoloom.storage.scratch import materialize


def ingest_stations(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest landed inventory record for each station into the station table."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    return work.upsert(tables.STATION, recipes.stations.derive(work)).drop("load_seq")


def ingest_daily(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_year: int | None = None,
    landed_since: date | None = None,
) -> DataFrame:
    """Upsert the landed daily records of known stations; corrections replace earlier rows.

    Pass ``landed_since`` for an incremental load that avoids reprocessing the full history.
    """
    work = Workspace(spark, landing_dir, warehouse_dir)
    daily_df = lookups.filter_from_year(
        _parse_daily_batch(work, landed_since, None), first_year
    )
    return work.upsert(tables.DAILY, daily_df).drop("load_seq")


def ingest_monthly(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_year: int | None = None,
) -> DataFrame:
    """Upsert the landed monthly and annual summaries of known stations into one table."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    summaries_df = lookups.filter_from_year(recipes.monthly.derive(work), first_year)
    return work.upsert(tables.MONTHLY, summaries_df).drop("load_seq")


def ingest_observations(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate overlapping downloads into one reading per station and timestamp."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    return observations.current_versions(recipes.get_readings(work)).drop("load_seq")


def clean_daily(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute missing daily values with station means and upsert into the cleaned table."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    return work.upsert(
        tables.CLEAN_DAILY, cleaning.impute_missing_values(work.stored(recipes.daily))
    )


def station_limits(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of each station's all-time maximum, mean and minimum values."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    work.stored(recipes.cleaned)
    return work.rebuild(recipes.limits).drop("day_count")


def upsert_daily_batch(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    landed_since: date = defaults.LATEST_BATCH_SINCE,
) -> DataFrame:
    """Upsert daily records landed since a date and return each row with its merge outcome.

    Batch values always overwrite existing values, even when null. If the daily table does not
    exist, it is first backfilled from the records that landed earlier.
    """
    work = Workspace(spark, landing_dir, warehouse_dir)

    def read_or_backfill_history() -> DataFrame:
        if work.warehouse.exists(tables.DAILY):
            return work.warehouse.read(tables.DAILY)
        return work.replace(tables.DAILY, _parse_daily_batch(work, None, landed_since))

    existing_df, batch_df = run_concurrently(
        spark,
        read_or_backfill_history,
        lambda: materialize(_parse_daily_batch(work, landed_since, None)),
    )
    work.warehouse.upsert(tables.DAILY, batch_df, force=True)
    merged_df = work.warehouse.read(tables.DAILY).drop("load_seq")
    return versions.with_merge_outcome(
        merged_df, existing_df, batch_df, tables.DAILY.key
    )


def weekly_weather_refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    history_before: date | None = defaults.LATEST_BATCH_SINCE,
) -> DataFrame:
    """Run the weekly pipeline (load, clean, compute limits, train) and summarise each station.

    Loads every landed record missing from the daily table, regardless of landing time. On an empty
    warehouse the pipeline runs twice: for records landed before ``history_before``, then the rest.
    Every stage is idempotent, so rerun the job to recover from a failure.
    """
    work = Workspace(spark, landing_dir, warehouse_dir)
    work.warehouse.upsert(tables.STATION, recipes.stations.derive(work))
    if work.warehouse.exists(tables.DAILY):
        join_keys = [*tables.DAILY.key, "load_seq"]
        batch_df = recipes.daily.derive(work).join(
            work.rows(recipes.daily), join_keys, "left_anti"
        )
    else:
        if history_before is not None:
            _refresh_tables(work, _parse_daily_batch(work, None, history_before))
        batch_df = _parse_daily_batch(work, history_before, None)
    return cleaning.build_refresh_summary(*_refresh_tables(work, batch_df))


def daily_load_audit(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count landed daily records by load outcome: stored, superseded, duplicate or rejected."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    raw_df = work.landing.read(feeds.DAILY_RECORDS)
    return records.audit_daily(raw_df, recipes.get_known_stations(work))


def _parse_daily_batch(
    work: Workspace, since: date | None, before: date | None
) -> DataFrame:
    raw_df = versions.filter_by_landing_time(
        work.landing.read(feeds.DAILY_RECORDS), since, before
    )
    return records.parse_daily(raw_df, recipes.get_known_stations(work))


def _refresh_tables(work: Workspace, batch_df: DataFrame) -> tuple[DataFrame, ...]:
    """Upsert a batch into the daily table and rebuild the downstream tables.

    New values change the station means, so historical missing values are imputed again too.
    """
    daily_df = work.upsert(tables.DAILY, batch_df)
    cleaned_df = work.rebuild(recipes.cleaned)
    return (
        daily_df,
        cleaned_df,
        work.rebuild(recipes.limits),
        work.rebuild(linear_models),
    )
