"""Entry points that dispatch to related jobs, for schedulers that select the job by parameter."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geoloom.plans.quakes.exports import export_ngsi_earthquakes
from geoloom.plans.weather.exports import export_ngsi_measurements, export_ngsi_stations
from geoloom.plans.weather.loads import ingest_daily, ingest_monthly, ingest_stations


def load_weather(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    kind: str = "day",
    first_year: int | None = None,
) -> DataFrame:
    """Run the ``stations``, ``month`` or ``day`` load. ``first_year`` applies to the last two."""
    jobs = {
        "stations": ingest_stations,
        "month": partial(ingest_monthly, first_year=first_year),
        "day": partial(ingest_daily, first_year=first_year),
    }
    return _get_job(jobs, kind)(spark, landing_dir, warehouse_dir)


def export_ngsi(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    kind: str = "stations",
) -> DataFrame:
    """Export ``stations``, ``measurements`` or ``earthquakes`` as NGSI v2 entities."""
    jobs = {
        "stations": export_ngsi_stations,
        "measurements": export_ngsi_measurements,
        "earthquakes": export_ngsi_earthquakes,
    }
    return _get_job(jobs, kind)(spark, landing_dir, warehouse_dir)


def _get_job(
    jobs: Mapping[str, Callable[..., DataFrame]], kind: str
) -> Callable[..., DataFrame]:
    if kind not in jobs:
        raise ValueError(f"kind must be one of {', '.join(jobs)}, not {kind!r}")
    return jobs[kind]
