"""Reporting jobs for stations and their cleaned weather history."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geoloom.metrics import CORE_METRICS, WIND_SPEEDS
from geoloom.operators.weather import lookups, observations, periods, summaries
from geoloom.operators.weather.lookups import LOCATION_COLUMNS
from geoloom.operators.weather.records import STATION_DAY_KEY
from geoloom.plans import defaults
from geoloom.plans.defaults import Period
from geoloom.plans.weather import recipes
from geoloom.plans.workspace import Workspace
from geoloom.session import run_concurrently
from geoloom.storage import tables


def station_lookup(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    station_id: str = defaults.STATION,
) -> DataFrame:
    """Look up a stored station by exact ID. The result is empty if there is no match."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    return lookups.filter_by_station(work.stored(recipes.stations), station_id).drop(
        "load_seq"
    )


def station_directory(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all stations, numbered by name and province, as a table for front ends."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    return work.replace(
        tables.STATION_DIRECTORY,
        lookups.build_station_directory(work.rows(recipes.stations)),
    )


def weather_day_all(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    day: date = defaults.MAP_DAY,
) -> DataFrame:
    """Return every station's weather on one date, with its location and temperature payload."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    enriched_df = lookups.with_station_attributes(
        recipes.get_cleaned_day(work, day), work.rows(recipes.stations)
    )
    return lookups.with_temperature_payload(
        enriched_df.select(*STATION_DAY_KEY, *LOCATION_COLUMNS, *CORE_METRICS)
    )


def weather_day_station(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    station_id: str = defaults.STATION,
    day: date = defaults.MAP_DAY,
) -> DataFrame:
    """Look up one station's weather on one date, with its location and temperature payload."""
    all_stations_df = weather_day_all(spark, landing_dir, warehouse_dir, day=day)
    return lookups.filter_by_station(all_stations_df, station_id)


def weather_last_days(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    today: date = defaults.TODAY,
    look_back: int = 10,
    station_id: str | None = None,
) -> DataFrame:
    """Return cleaned weather for today and the previous ``look_back`` days, for the dashboard."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    period = Period(today - timedelta(days=look_back), today)
    daily_df = lookups.filter_by_date_range(
        work.rows(recipes.cleaned, *period.years), *period
    )
    return lookups.filter_by_station(daily_df, station_id).select(
        *STATION_DAY_KEY, *CORE_METRICS, *WIND_SPEEDS
    )


def weather_with_station(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich the cleaned daily records with station name, province and location."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    attributes = (*LOCATION_COLUMNS, "altitude")
    enriched_df = lookups.with_station_attributes(
        work.rows(recipes.cleaned), work.rows(recipes.stations), attributes
    )
    return enriched_df.select(*STATION_DAY_KEY, *attributes, *CORE_METRICS)


def interval_means_all(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = defaults.TWELVE_MONTHS,
) -> DataFrame:
    """Compute every station's mean metrics over a period, with its name and location."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    daily_df = lookups.filter_by_date_range(
        work.stored(recipes.cleaned, *period.years), *period
    )
    means_df = summaries.compute_means(daily_df)
    enriched_df = lookups.with_station_attributes(means_df, work.rows(recipes.stations))
    return enriched_df.select("station_id", *LOCATION_COLUMNS, *means_df.columns[1:])


def interval_means_station(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    station_id: str = defaults.STATION,
    period: Period = defaults.SUMMER,
) -> DataFrame:
    """Compute one station's mean metrics over a period."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    daily_df = lookups.filter_by_station(
        work.rows(recipes.cleaned, *period.years), station_id
    )
    return summaries.compute_means(lookups.filter_by_date_range(daily_df, *period))


def limits_lookup(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    station_id: str | None = None,
) -> DataFrame:
    """Read the stored all-time statistics for one or all stations, with name and location."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    limits_df = lookups.filter_by_station(work.stored(recipes.limits), station_id)
    return lookups.with_station_attributes(limits_df, work.rows(recipes.stations))


def station_profiles(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute every station's all-time maximum, minimum and mean profile, with its attributes."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    attributes = ("name", "province", "indsinop", "latitude", "longitude", "altitude")
    profiles_df = summaries.compute_profiles(work.rows(recipes.cleaned))
    return lookups.with_station_attributes(
        profiles_df, work.rows(recipes.stations), attributes
    )


def metric_series(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    metrics: Sequence[str] = CORE_METRICS,
) -> DataFrame:
    """Write the time series for station history charts, sorted by station, metric and date."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    return work.replace(
        tables.METRIC_SERIES,
        summaries.build_chart_series(work.rows(recipes.cleaned), metrics),
    )


def latest_observation(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each station's most recent reading."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    return observations.newest(recipes.get_readings(work)).drop("load_seq")


def reconcile_monthly(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up daily records by month and year, and report missing or mismatched summaries."""
    work = Workspace(spark, landing_dir, warehouse_dir)
    readers = (
        partial(work.stored, definition)
        for definition in (recipes.daily, recipes.monthly)
    )
    return periods.reconcile(*run_concurrently(spark, *readers))
