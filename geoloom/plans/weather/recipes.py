"""Definitions of the weather tables derived from landed data."""

from datetime import date

from pyspark.sql import DataFrame

from geoloom.operators.versions import union_all
from geoloom.operators.weather import (
    cleaning,
    lookups,
    observations,
    records,
    summaries,
)
from geoloom.plans.workspace import Workspace, table_definition
from geoloom.sources import feeds
from geoloom.storage import tables


@table_definition(tables.STATION)
def stations(work: Workspace) -> DataFrame:
    """Return the latest inventory record for each station."""
    return records.parse_stations(work.landing.read(feeds.STATION_INVENTORY))


def get_known_stations(work: Workspace) -> DataFrame:
    """Return the valid station IDs from the stored table and the landed inventory."""
    if not (
        work.warehouse.exists(tables.STATION)
        and work.landing.has(feeds.STATION_INVENTORY)
    ):
        return work.rows(stations).select("station_id")
    station_dfs = (work.rows(stations), stations.derive(work))
    return union_all(df.select("station_id") for df in station_dfs).distinct()


@table_definition(tables.DAILY)
def daily(work: Workspace) -> DataFrame:
    """Return the latest record for each known station and day."""
    return records.parse_daily(
        work.landing.read(feeds.DAILY_RECORDS), get_known_stations(work)
    )


@table_definition(tables.MONTHLY)
def monthly(work: Workspace) -> DataFrame:
    """Return the latest summary for each known station and month or year."""
    return records.parse_monthly(
        work.landing.read(feeds.MONTHLY_RECORDS), get_known_stations(work)
    )


@table_definition(tables.CLEAN_DAILY)
def cleaned(work: Workspace) -> DataFrame:
    """Return the daily records with missing values imputed."""
    return cleaning.impute_missing_values(work.rows(daily).drop("load_seq"))


@table_definition(tables.STATION_LIMITS)
def limits(work: Workspace) -> DataFrame:
    """Compute each station's all-time statistics."""
    return summaries.compute_limits(work.rows(cleaned))


def get_cleaned_day(
    work: Workspace, day: date, station_id: str | None = None
) -> DataFrame:
    """Return the cleaned records for one date, optionally filtered by station."""
    cleaned_df = work.rows(cleaned, day.year, day.year)
    return lookups.filter_by_station(
        lookups.filter_by_date(cleaned_df, day), station_id
    )


def get_readings(work: Workspace) -> DataFrame:
    """Parse all landed observations into typed readings, keeping every version."""
    return observations.parse_readings(work.landing.read(feeds.STATION_OBSERVATIONS))


@table_definition(tables.LATEST_OBSERVATION)
def latest_readings(work: Workspace) -> DataFrame:
    """Return each station's most recent reading."""
    return observations.newest(get_readings(work))
