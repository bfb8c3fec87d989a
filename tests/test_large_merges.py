"""Tests that merging into a large table shuffles only the stored rows the batch requires."""

from dataclasses import replace

import pytest

from geoloom.operators import joins
from geoloom.storage import warehouse as storage
from geoloom.storage.pruning import KeyScope
from geoloom.storage.tables import Table
from tests.building import get_physical_plan, collect_sorted_tuples

TRIP_KEY = ("feed", "trip")
TRIPS = Table(
    "trips", dict.fromkeys((*TRIP_KEY, "version"), "bigint"), TRIP_KEY, ("version",)
)


def make_trips(spark, count: int, version: int):
    return spark.range(count).selectExpr(
        "id div 10 feed", "id % 10 trip", f"{version}L version"
    )


def test_merge_into_few_large_files_receives_only_matching_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "FEW_BYTES", 100)
    warehouse = storage.Warehouse(spark, str(tmp_path))
    merge_inputs = []
    warehouse.replace(TRIPS, make_trips(spark, 100, 1))
    warehouse.rewrite(
        TRIPS,
        make_trips(spark, 3, 2),
        TRIP_KEY,
        lambda stored_df, batch_df: merge_inputs.append(stored_df) or batch_df,
    )
    assert merge_inputs[0].count() == 3
    assert collect_sorted_tuples(warehouse.read(TRIPS).groupBy("version").count()) == [
        (1, 97),
        (2, 3),
    ]


def test_large_key_scope_prefilters_with_broadcast_join_on_feed(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    stored_df = make_trips(spark, 100, 1)
    scope = KeyScope(TRIPS, make_trips(spark, 15, 2).select(*TRIP_KEY))
    matched_df = scope.select(stored_df)
    unmatched_df = scope.exclude(stored_df)
    assert all(
        "BroadcastHashJoin" in get_physical_plan(df)
        for df in (matched_df, unmatched_df)
    )
    assert (collect_sorted_tuples(matched_df), collect_sorted_tuples(unmatched_df)) == (
        collect_sorted_tuples(stored_df)[:15],
        collect_sorted_tuples(stored_df)[15:],
    )


def test_bulk_upsert_merges_and_buckets_in_one_shuffle(spark, warehouse, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    table = replace(TRIPS, bucketed_by="feed")
    warehouse.replace(table, make_trips(spark, 100, 1))
    written_dfs, original_write = [], warehouse._write
    monkeypatch.setattr(
        warehouse,
        "_write",
        lambda *args: written_dfs.append(args[1]) or original_write(*args),
    )
    warehouse.upsert(table, make_trips(spark, 45, 2))
    assert [get_physical_plan(df).count(") Exchange") for df in written_dfs] == [1]
    assert collect_sorted_tuples(warehouse.read(table).groupBy("version").count()) == [
        (1, 55),
        (2, 45),
    ]


def test_replacing_all_groups_writes_only_once(spark, warehouse, monkeypatch):
    warehouse.replace(TRIPS, make_trips(spark, 100, 1))
    written_dfs, original_write = [], warehouse._write
    monkeypatch.setattr(
        warehouse,
        "_write",
        lambda *args: written_dfs.append(args[1]) or original_write(*args),
    )
    warehouse.replace_groups(
        TRIPS, spark.range(10).toDF("feed"), make_trips(spark, 95, 2)
    )
    assert len(written_dfs) == 1
    assert collect_sorted_tuples(warehouse.read(TRIPS)) == collect_sorted_tuples(
        make_trips(spark, 95, 2)
    )


@pytest.mark.parametrize("broadcast_rows", [5, 100])
def test_groups_are_read_derived_and_written_in_one_shuffle(
    spark, warehouse, configure, monkeypatch, broadcast_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    table = replace(TRIPS, bucketed_by="feed")
    feeds_df = spark.range(10).toDF("feed")
    warehouse.replace(table, make_trips(spark, 100, 1))
    total_expr = "sum(version) OVER (PARTITION BY feed) AS version"
    derived_df = warehouse.matching(table, feeds_df).selectExpr(*TRIP_KEY, total_expr)
    written_dfs, original_write = [], warehouse._write
    monkeypatch.setattr(
        warehouse,
        "_write",
        lambda *args: written_dfs.append(args[1]) or original_write(*args),
    )
    assert collect_sorted_tuples(
        warehouse.replace_groups(table, feeds_df, derived_df)
    ) == collect_sorted_tuples(make_trips(spark, 100, 10))
    (plan_nodes,) = (get_physical_plan(df).split("\n\n") for df in written_dfs)
    assert sum(") Scan parquet" in node for node in plan_nodes) == 1
    assert sum(") Exchange" in node and "trip#" in node for node in plan_nodes) == 1


@pytest.mark.parametrize("few_files", [0, 64])
def test_replace_groups_returns_only_replacement_rows(spark, tmp_path, few_files):
    warehouse = storage.Warehouse(spark, str(tmp_path), few_files)
    warehouse.replace(TRIPS, make_trips(spark, 100, 1))
    result_df = warehouse.replace_groups(
        TRIPS, spark.range(2).toDF("feed"), make_trips(spark, 15, 2)
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        make_trips(spark, 15, 2)
    )
    assert collect_sorted_tuples(warehouse.read(TRIPS).groupBy("version").count()) == [
        (1, 80),
        (2, 15),
    ]
