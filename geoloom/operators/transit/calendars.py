"""Expand weekly calendars and their exceptions into the dates on which each route runs.

Trips are pre-aggregated by route and service, so only the aggregates fan out across dates.
"""

from pyspark.sql import DataFrame

from geoloom.functions.expressions import columns
from geoloom.operators.joins import look_up
from geoloom.operators.ordering import repartition_for_fanout
from geoloom.operators.transit.network import ROUTE
from geoloom.sources.feeds import WEEKDAYS

SERVICE_KEY = ["feed_id", "service_id"]

# Expand calendars in chunks of this many days, so even one ending in 9999 is spread across tasks.
_DAYS_PER_CHUNK = 366


def expand_service_dates(calendar: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Return one row per service and ``service_date`` on which it runs.

    ``exceptions`` must be unique by service and date.
    """
    chunk_starts = (
        f"sequence(unix_date(start_date), unix_date(end_date), {_DAYS_PER_CHUNK})"
    )
    chunk_days = f"sequence(first_day, least(first_day + {_DAYS_PER_CHUNK - 1}, unix_date(end_date)))"
    chunks = calendar.filter("start_date <= end_date").selectExpr(
        *SERVICE_KEY,
        "end_date",
        f"array({', '.join(WEEKDAYS)}) runs",
        f"explode({chunk_starts}) first_day",
    )
    weekly_dates = (
        repartition_for_fanout(chunks, [*SERVICE_KEY, "first_day"])
        .selectExpr(*SERVICE_KEY, "runs", f"explode({chunk_days}) AS day")
        .filter("runs[weekday(date_from_unix_date(day))]")
        .selectExpr(*SERVICE_KEY, "date_from_unix_date(day) AS service_date")
    )
    exception_dates = exceptions.withColumnRenamed("exception_date", "service_date")
    added_dates = exception_dates.filter("exception_type = 1").select(
        *weekly_dates.columns
    )
    return weekly_dates.join(
        exception_dates, weekly_dates.columns, "left_anti"
    ).unionByName(added_dates)


def aggregate_route_services(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the trip count, first departure and last arrival (if any) per route and service."""
    group_cols = [*ROUTE, "service_id"]
    combined = trips.selectExpr(*group_cols, "1 AS trip").unionByName(
        stop_times.select(*group_cols, "departure_s", "arrival_s"),
        allowMissingColumns=True,
    )
    agg_exprs = (
        "count(trip) trips",
        "min(departure_s) departure_s",
        "max(arrival_s) arrival_s",
    )
    return combined.groupBy(*group_cols).agg(*columns(*agg_exprs))


def aggregate_route_days(
    services: DataFrame, service_dates: DataFrame, routes: DataFrame
) -> DataFrame:
    """Roll up the output of :func:`aggregate_route_services` by route and service date."""
    services_with_agency = look_up(services, routes.select(*ROUTE, "agency_id"), ROUTE)
    return (
        service_dates.join(services_with_agency, SERVICE_KEY)
        .groupBy(*ROUTE, "service_date", "agency_id")
        .agg(
            *columns(
                "sum(trips) AS trip_count",
                "min(departure_s) AS first_departure_s",
                "max(arrival_s) AS last_arrival_s",
            )
        )
    )
