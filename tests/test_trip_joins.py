"""Tests that joins from trips to routes and from stop times to trips stream their left side."""

import re

from geoloom.operators.joins import shuffle_hash_lookup
from geoloom.plans.transit import reports
from tests.building import get_physical_plan

SHUFFLED_HASH_JOIN = ("ShuffledHashJoin", "BuildRight")


def get_inner_join_strategies(df, join_key: str) -> list[tuple[str, str]]:
    """Return the strategy and build side, if any, of each inner join on `join_key`."""
    plan = get_physical_plan(df)
    matching_node_ids = re.findall(
        rf"^\((\d+)\) \w+Join.*\nLeft keys .* {join_key}#", plan, re.MULTILINE
    )
    joins = re.findall(r"(\w+Join) Inner ?(\w*) \((\d+)\)", plan)
    return [
        (strategy, build_side)
        for strategy, build_side, node_id in joins
        if node_id in matching_node_ids
    ]


def test_network_edges_streams_trips_and_stop_times_in_validation_joins(spark, landing):
    edges_df = reports.network_edges(spark, landing)
    assert get_inner_join_strategies(edges_df, "route_id") == [SHUFFLED_HASH_JOIN]
    assert get_inner_join_strategies(edges_df, "trip_id") == [SHUFFLED_HASH_JOIN]


def test_shuffle_hash_lookup_splits_skewed_partitions(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    trips_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "string(if(id % 3 = 0, id % 1000, 0)) AS route_id", "xxhash64(id) AS trip"
    )
    routes_df = spark.range(1000).selectExpr("string(id % 500) AS route_id").distinct()
    joined_df = shuffle_hash_lookup(trips_df, routes_df, ["route_id"])
    assert len(joined_df.toArrow()) == 50_000
    assert "ShuffledHashJoin(skew=true)" in get_physical_plan(joined_df)


def test_network_extent_streams_raw_stop_times_in_agency_lookup(spark, landing):
    assert get_inner_join_strategies(
        reports.network_extent(spark, landing), "trip_id"
    ) == [SHUFFLED_HASH_JOIN]
