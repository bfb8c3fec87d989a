"""Earthquake table definition and helpers for reading events by date range."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from geoloom.operators.quakes import catalogue, search
from geoloom.plans.workspace import Workspace, table_definition
from geoloom.sources import feeds
from geoloom.storage import tables


@table_definition(tables.EARTHQUAKE)
def earthquakes(work: Workspace) -> DataFrame:
    """Return the latest valid version of each event in the landing data."""
    return catalogue.parse_features(work.landing.read(feeds.QUAKE_FEATURES))


def get_events_between(
    work: Workspace, since: date, until: date | None = None
) -> DataFrame:
    """Return the events in the given date range."""
    events = work.rows(earthquakes, since.year, until and until.year)
    return search.in_period(events, since, until)


def get_last_week_events(work: Workspace, today: date) -> DataFrame:
    """Return the events since midnight seven days before ``today``."""
    return get_events_between(work, today - timedelta(days=7))


def earliest(events: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` events, ordered by event time."""
    return events.orderBy(*catalogue.TIME_ORDER).limit(count)
