"""Deterministic trip sampling for maps that show only a few vehicles."""

from pyspark.sql import DataFrame

from geoloom.functions.expressions import columns
from geoloom.functions.sampling import random_rank
from geoloom.operators.joins import look_up
from geoloom.operators.transit.lines import TRIP_KEY
from geoloom.operators.transit.network import AGENCY, LINK, ROUTE

# Up to this threshold, Spark applies a window group limit both before and after the shuffle.
GROUP_LIMIT_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"
SALT_BUCKETS = 256


def cap_per_route(trips: DataFrame, max_trips: int, seed: int) -> DataFrame:
    """Uniformly sample at most ``max_trips`` trips per route, numbered by ``slot_no``.

    The trips with the lowest random ranks are kept. To limit skew, large routes are pruned before
    the shuffle by route: within each input task, or within salted groups if ``max_trips`` is large.
    """
    ranked = trips.selectExpr(
        *ROUTE, "trip_id", f"{random_rank(TRIP_KEY, 'cap', seed)} AS rank"
    )
    if max_trips >= int(trips.sparkSession.conf.get(GROUP_LIMIT_CONF_KEY)):
        ranked = _limit_per_group(
            ranked, [*ROUTE, f"pmod(rank, {SALT_BUCKETS})"], max_trips
        ).drop("slot_no")
    trip_counts = trips.groupBy(*ROUTE).agg(*columns("count(*) AS route_trip_count"))
    sampled = _limit_per_group(ranked, ROUTE, max_trips).join(trip_counts, ROUTE)
    return sampled.select(*ROUTE, "slot_no", "trip_id", "route_trip_count")


def sample_per_agency(
    agency_trips: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` trips per agency, with replacement.

    Each draw ranks the trips in an independent random order and takes the first. This is a plain
    aggregation, so an agency's trips need not be numbered or shuffled to a single partition.
    """
    if sample_size < 1:
        raise ValueError("at least one trip must be drawn")
    sample_exprs = (
        f"min_by((trip_id, route_id), xxhash64(rank, {draw_no}))"
        for draw_no in range(sample_size)
    )
    return (
        agency_trips.selectExpr("*", f"{random_rank(TRIP_KEY, 'draw', seed)} AS rank")
        .groupBy(*AGENCY)
        .agg(
            *columns(
                f"array({', '.join(sample_exprs)}) AS drawn",
                "count(*) AS agency_trip_count",
            )
        )
        .selectExpr(
            *AGENCY, "posexplode(drawn) AS (position, trip)", "agency_trip_count"
        )
        .selectExpr(*AGENCY, "position + 1 AS draw_no", "trip.*", "agency_trip_count")
    )


def mark_sampled_trips(trips: DataFrame, sampled_trips: DataFrame) -> DataFrame:
    """Add ``is_drawn``, which is true for sampled trips and null otherwise."""
    return look_up(
        trips,
        sampled_trips.selectExpr(*TRIP_KEY, "true AS is_drawn").distinct(),
        TRIP_KEY,
    )


def compute_link_coverage(marked_segments: DataFrame) -> DataFrame:
    """Return each link with the lowest sampled trip ID that covers it, or flag it as uncovered."""
    return (
        marked_segments.groupBy(*LINK)
        .agg(*columns("min(if(is_drawn, trip_id, NULL)) AS covering_trip_id"))
        .selectExpr("*", "covering_trip_id IS NULL AS is_uncovered")
    )


def _limit_per_group(
    ranked: DataFrame, partition_by: list[str], limit: int
) -> DataFrame:
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY rank, trip_id)"
    return ranked.selectExpr("*", f"{row_number_expr} AS slot_no").filter(
        f"slot_no <= {int(limit)}"
    )
