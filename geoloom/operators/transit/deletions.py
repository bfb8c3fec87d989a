"""Cascading deletes of agencies and stops."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from geoloom.functions.expressions import columns, literal, named_struct
from geoloom.operators.joins import broadcast_if_small, look_up
from geoloom.operators.transit.lines import TRIP_KEY, order_stop_times, diff_stop_times
from geoloom.operators.transit.network import AGENCY, ROUTE, STOP
from geoloom.operators.versions import union_all
from geoloom.storage.scratch import materialize


def find_cascade_delete_keys(
    delete_requests: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the keys of the trips, routes, agencies and stops to delete.

    The result is keyed by file name, child tables first. Each row of ``delete_requests`` has a
    ``feed_id`` and an ``agency_id``, a ``stop_id`` or both. Unknown, null and duplicate entries
    have no effect.
    """
    requested_keys = (
        delete_requests.select(key).dropna().distinct() for key in (AGENCY, STOP)
    )
    agencies, stops = map(materialize, requested_keys)
    routes = materialize(
        look_up(tables["routes"], agencies, AGENCY, "left_semi").select(ROUTE)
    )
    trips = materialize(
        look_up(tables["trips"], routes, ROUTE, "left_semi").select(TRIP_KEY)
    )
    return {"trips": trips, "routes": routes, "agency": agencies, "stops": stops}


def find_affected_trips(
    stop_times: DataFrame, delete_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the keys of trips that lose some or all of their stop times."""
    trips_with_deleted_stops = look_up(
        stop_times, delete_keys["stops"], STOP, "left_semi"
    ).select(TRIP_KEY)
    return trips_with_deleted_stops.unionByName(delete_keys["trips"]).distinct()


def get_remaining_stop_times(
    stop_times: DataFrame, delete_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the stop times left after deletion, renumbered from 1 in their original order.

    ``stop_times`` must contain complete trips.
    """
    remaining = look_up(
        stop_times.drop("stop_order"), delete_keys["stops"], STOP, "left_anti"
    )
    return order_stop_times(
        look_up(remaining, delete_keys["trips"], TRIP_KEY, "left_anti"),
        sized_by=stop_times,
    )


def build_deletion_summary(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    affected_trips: DataFrame,
) -> DataFrame:
    """Return ``rows_deleted``, ``rows_left`` and ``rows_renumbered`` per feed and file.

    All rows are counted, but only the feeds in ``affected_trips`` are sorted and compared.
    """
    affected_feeds = materialize(affected_trips.select("feed_id").distinct())
    affected_feeds = broadcast_if_small(affected_feeds, affected_feeds.count())
    stop_time_diff = diff_stop_times(
        *(
            look_up(tables["stop_times"], affected_feeds, ["feed_id"], "left_semi")
            for tables in (before, after)
        )
    )
    dfs_to_count = {
        **{(name, "before"): df for name, df in before.items()},
        **{(name, "after"): df for name, df in after.items()},
        ("stop_times", "moved"): stop_time_diff.filter("stop_order <> previous_order"),
    }
    tagged_rows = union_all(
        df.selectExpr("feed_id", f"'{name} {state}' AS tally")
        for (name, state), df in dfs_to_count.items()
    )

    def count_expr(name: str, state: str) -> str:
        return f"sum(if(tally = '{name} {state}', count, 0))"

    file_summaries = (
        named_struct(
            {
                "file_name": literal(name),
                "rows_deleted": f"{count_expr(name, 'before')} - {count_expr(name, 'after')}",
                "rows_left": count_expr(name, "after"),
                "rows_renumbered": count_expr(name, "moved"),
            }
        )
        for name in before
    )
    counts_by_feed = tagged_rows.groupBy("feed_id", "tally").count().groupBy("feed_id")
    return counts_by_feed.agg(
        *columns(f"array({', '.join(file_summaries)}) AS files")
    ).selectExpr("feed_id", "inline(files)")
