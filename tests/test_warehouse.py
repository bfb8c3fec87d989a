"""Tests for warehouse tables and exports: upserts, overwrites and failure recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from geoloom.operators.quakes.catalogue import parse_features
from geoloom.plans.maintenance import compact_table, drop_tables, read_table
from geoloom.sources import feeds
from geoloom.storage import pruning, tables
from geoloom.storage.scratch import materialize_and_release, get_scratch_root
from geoloom.storage.tables import Table
from geoloom.storage.warehouse import Warehouse
from tests.building import (
    epoch_ms,
    make_feature,
    make_df,
    make_feed_df,
    to_local_path,
    get_physical_plan,
    collect_sorted_tuples,
)

ITEMS = Table(
    "items",
    {"id": "string", "made": "date", "amount": "int", "load_seq": "bigint"},
    key=("id",),
    recency=("load_seq",),
    dated_by="made",
)


@pytest.fixture
def items(spark):
    """Return a factory that builds ITEMS DataFrames from tuples with a year in place of the date."""

    def make_items(*rows: tuple):
        dated_rows = [
            (item_id, date(year, 1, 1), *rest) for item_id, year, *rest in rows
        ]
        return make_df(spark, dated_rows, ITEMS.schema)

    return make_items


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.exists(ITEMS)
    assert warehouse.read(ITEMS).dtypes == list(ITEMS.columns.items())
    assert warehouse.read(ITEMS, 2020, 2021).count() == 0


def test_upsert_replaces_entire_rows_and_ignores_stale_updates(warehouse, items):
    warehouse.upsert(
        ITEMS, items(("a", 2020, 5, 1), ("b", 2020, 5, 9), ("c", 2020, 5, 1))
    )
    batch_df = items(("a", 2020, None, 2), ("b", 2020, 6, 2), ("d", 2020, 6, 2))
    for _ in range(2):
        warehouse.upsert(ITEMS, batch_df)
        stored_rows = collect_sorted_tuples(warehouse.read(ITEMS), "id", "amount")
        assert stored_rows == [("a", None), ("b", 5), ("c", 5), ("d", 6)]
    warehouse.upsert(ITEMS, batch_df, force=True)
    assert ("b", 6) in collect_sorted_tuples(warehouse.read(ITEMS), "id", "amount")


def test_upsert_moves_row_between_partitions_without_rewriting_other_files(
    warehouse, items
):
    warehouse.replace(ITEMS, items(("a", 2020, 1, 1), ("b", 2021, 1, 1)))
    files_before = set(warehouse.read(ITEMS).inputFiles())
    warehouse.upsert(ITEMS, items(("a", 2022, 2, 2)))
    assert collect_sorted_tuples(warehouse.read(ITEMS), "id", "amount") == [
        ("a", 2),
        ("b", 1),
    ]
    (unchanged_file,) = files_before & set(warehouse.read(ITEMS).inputFiles())
    (unused_file,) = warehouse.unused_files(ITEMS)
    assert "year=2021" in unchanged_file and "year=2020" in unused_file


def test_upsert_of_recent_batch_rewrites_few_files_and_shuffles_only_batch_keys(
    spark, warehouse, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "40")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def make_events(rows: list[dict]):
        return parse_features(make_feed_df(spark, feeds.QUAKE_FEATURES, rows))

    start_ms = epoch_ms("2024-01-01")
    history = [
        make_feature(str(n), start_ms + n * 3_600_000, lon=n % 360 - 180)
        for n in range(8000)
    ]
    warehouse.replace(tables.EARTHQUAKE, make_events(history))
    files_before = set(warehouse.read(tables.EARTHQUAKE).inputFiles())

    written_dfs, original_write = [], warehouse._write
    monkeypatch.setattr(
        warehouse,
        "_write",
        lambda *args: written_dfs.append(args[1]) or original_write(*args),
    )
    updates = [*history[-149:], make_feature("7000", start_ms - 1)]
    warehouse.upsert(
        tables.EARTHQUAKE, make_events([{**row, "load_seq": 10**16} for row in updates])
    )

    result_df = warehouse.read(tables.EARTHQUAKE)
    assert (
        len(files_before) == 40 and len(files_before - set(result_df.inputFiles())) <= 3
    )
    assert (
        result_df.count() == 8000
        and warehouse.read(tables.EARTHQUAKE, 2023, 2023).count() == 1
    )
    unchanged_df, merged_df = written_dfs
    assert (
        ") Exchange" not in get_physical_plan(unchanged_df) and merged_df.count() == 150
    )


def test_upsert_inserts_new_keys_without_rewriting_files(warehouse, items):
    warehouse.replace(ITEMS, items())
    for item_id in "abc":
        warehouse.upsert(ITEMS, items((item_id, 2020, 1, 1)))
    warehouse.upsert(ITEMS, items())
    assert collect_sorted_tuples(warehouse.read(ITEMS), "id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert warehouse.unused_files(ITEMS) == []


def test_replace_groups_deletes_group_rows_missing_from_batch(spark, warehouse, items):
    warehouse.replace(
        ITEMS, items(("a", 2020, 1, 1), ("b", 2021, 1, 1), ("c", 2021, 2, 1))
    )
    warehouse.replace_groups(
        ITEMS, make_df(spark, [(1,)], "amount int"), items(("d", 2022, 1, 2))
    )
    assert collect_sorted_tuples(warehouse.read(ITEMS), "id") == [("c",), ("d",)]


def test_partition_pruning_handles_extreme_years(warehouse, items):
    warehouse.replace(
        ITEMS, items(("a", 5, 1, 1), ("b", 2021, 1, 1), ("c", 9999, 1, 1))
    )
    for item_id, year in (("a", 5), ("b", 2021), ("c", 9999)):
        assert collect_sorted_tuples(warehouse.read(ITEMS, year, year), "id") == [
            (item_id,)
        ]


def test_failed_write_preserves_existing_rows(warehouse, items):
    warehouse.replace(ITEMS, items(("a", 2020, 1, 1), ("b", 2020, 2, 1)))
    failing_expr = "if(id = 'b', raise_error('stopped'), 0) AS amount"
    with pytest.raises(Exception, match="stopped"):
        warehouse.rewrite(
            ITEMS,
            items(("a", 2020, 0, 2), ("b", 2020, 0, 2)),
            ["id"],
            lambda stored_df, _: stored_df.selectExpr(
                "id", "made", failing_expr, "load_seq"
            ),
        )
    assert collect_sorted_tuples(warehouse.read(ITEMS), "id", "amount") == [
        ("a", 1),
        ("b", 2),
    ]


def test_replace_removes_stale_rows_and_preserves_reader_snapshots(warehouse, items):
    warehouse.replace(ITEMS, items(("a", 2020, 1, 1)))
    snapshot_df = warehouse.read(ITEMS)
    warehouse.replace(ITEMS, snapshot_df.filter("id = 'nothing'"))
    assert warehouse.exists(ITEMS) and warehouse.read(ITEMS).count() == 0
    assert snapshot_df.count() == 1


def test_update_columns_preserves_other_columns(spark, warehouse, items):
    warehouse.replace(
        ITEMS, items(("a", 2020, 1, 1), ("b", 2020, 2, 2), ("c", 2020, 3, 3))
    )
    updates_df = make_df(
        spark, [("a", None), ("b", 7), ("new", 8)], "id string, amount int"
    )
    warehouse.update_columns(ITEMS, updates_df)
    assert collect_sorted_tuples(
        warehouse.read(ITEMS).selectExpr("id", "year(made)", "amount", "load_seq")
    ) == [
        ("a", 2020, None, 1),
        ("b", 2020, 7, 2),
        ("c", 2020, 3, 3),
        ("new", None, 8, None),
    ]
    with pytest.raises(ValueError, match="colour"):
        warehouse.update_columns(
            ITEMS, updates_df.withColumnRenamed("amount", "colour")
        )


def test_concurrent_write_is_rejected(warehouse, items):
    def write_concurrently(stored_df, batch_df):
        warehouse.replace(ITEMS, items(("first", 2020, 1, 1)))
        return batch_df

    with pytest.raises(FileExistsError):
        warehouse.rewrite(
            ITEMS, items(("second", 2020, 1, 1)), ["id"], write_concurrently
        )
    assert collect_sorted_tuples(warehouse.read(ITEMS), "id") == [("first",)]


def test_drop_tables_lists_files_without_deleting_them(spark, warehouse, tmp_path):
    row = (1, "a", "url", "name", "UTC", (0, 0, 1))
    warehouse.replace(
        tables.GTFS_AGENCY, make_df(spark, [row], tables.GTFS_AGENCY.schema)
    )
    job_args = (spark, str(tmp_path), warehouse.folder.path)
    with pytest.raises(ValueError, match="no such tables"):
        drop_tables(*job_args, names=["gtfs_agency", "typo"])
    assert warehouse.exists(tables.GTFS_AGENCY)
    unused_files = drop_tables(*job_args, names=["gtfs_agency"]).collect()
    assert not warehouse.exists(tables.GTFS_AGENCY)
    assert unused_files and all(
        to_local_path(file.file_path).exists() for file in unused_files
    )


def test_compaction_merges_files_and_preserves_rows(spark, warehouse, tmp_path):
    rows = [(feed_id, "a", "url", "name", "UTC", (0, 0, 1)) for feed_id in range(3)]
    for row in rows:
        warehouse.upsert(
            tables.GTFS_AGENCY, make_df(spark, [row], tables.GTFS_AGENCY.schema)
        )
    job_args = (spark, str(tmp_path), warehouse.folder.path)
    assert len(compact_table(*job_args, name="gtfs_agency").inputFiles()) == 1
    assert collect_sorted_tuples(read_table(*job_args, name="gtfs_agency")) == rows


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("pushed_values", [1, 5_000])
def test_key_index_tracks_moved_rows_and_marks_stale_index_files_unused(
    warehouse, items, monkeypatch, pushed_values
):
    monkeypatch.setattr(pruning, "PUSHED_VALUES", pushed_values)
    table = replace(ITEMS, is_indexed=True)
    special_char_id = "it's ${odd} \\ 🚉"
    warehouse.replace(
        table,
        items(("a", 2020, 1, 1), (special_char_id, 2020, 1, 1), ("z", 2021, 1, 1)),
    )
    warehouse.upsert(table, items(("a", 2022, 2, 2), ("new", 2022, 2, 2)))
    warehouse.upsert(
        table,
        items(("a", 2023, 3, 3), (special_char_id, 2023, 3, 3), ("z", 2023, 0, 0)),
    )
    for path in warehouse.unused_files(table):
        to_local_path(path).unlink()
    matched_df = warehouse.matching(table, warehouse.read(table).select("id"))
    assert collect_sorted_tuples(matched_df, "id", "amount") == [
        ("a", 3),
        (special_char_id, 3),
        ("new", 2),
        ("z", 1),
    ]
    index_files = to_local_path(warehouse.folder.path).rglob("keys/*/part-*")
    assert len({path.parent for path in index_files}) == 2


def test_scalar_load_seq_is_stored_as_struct_with_table_stamp(spark, warehouse):
    schema = tables.GTFS_AGENCY.schema.replace(feeds.ARRIVAL_ORDER, "bigint")
    warehouse.replace(
        tables.GTFS_AGENCY, make_df(spark, [(1, "a", "url", "name", "UTC", 7)], schema)
    )
    assert collect_sorted_tuples(warehouse.read(tables.GTFS_AGENCY), "load_seq.*") == [
        (feeds.TABLE_STAMP, 0, 7)
    ]


def test_materialize_and_release_preserves_rows_and_removes_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    counts_df = (
        spark.range(1000)
        .repartition(3)
        .selectExpr("id % 2 AS odd")
        .groupBy("odd")
        .count()
    )
    materialized_df = materialize_and_release(counts_df)
    assert list_shuffle_files() <= files_before
    assert collect_sorted_tuples(materialized_df) == [(0, 500), (1, 500)]


def test_upsert_matches_keys_in_indexed_and_small_unindexed_writes(
    spark, tmp_path, items
):
    table = replace(ITEMS, is_indexed=True)
    warehouse = Warehouse(spark, str(tmp_path))
    Warehouse(spark, str(tmp_path), few_files=0).replace(
        table, items(("a", 2020, 1, 1), ("b", 2021, 1, 1))
    )
    warehouse.upsert(table, items(("c", 2022, 1, 2), ("d", 2019, 1, 2)))
    files_before = set(warehouse.read(table).inputFiles())
    warehouse.upsert(table, items(("a", 2023, 2, 3), ("c", 2023, 2, 3)))

    assert collect_sorted_tuples(warehouse.read(table), "id", "amount") == [
        ("a", 2),
        ("b", 1),
        ("c", 2),
        ("d", 1),
    ]
    assert len(files_before & set(warehouse.read(table).inputFiles())) == 2
    assert len(list(tmp_path.glob("tables/items/keys/*"))) == 1
