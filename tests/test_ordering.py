"""Tests for row numbering and lead values against plain Python, including skewed groups."""

import random
from itertools import groupby, pairwise

import pytest

from geoloom.operators.ordering import (
    find_skewed_keys,
    number_skewed_groups,
    with_global_row_number,
    with_lead_value,
)
from tests.building import make_df, collect_sorted_tuples


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small test partitions are not merged into one."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def make_skewed_groups() -> list[tuple[str, int]]:
    values = random.Random(1).sample(range(10_000), 330)
    sizes = {"hot": 200, "also hot": 100, "at limit": 20, "small": 9, "single": 1}
    return [(group, values.pop()) for group, size in sizes.items() for _ in range(size)]


def test_global_row_numbers_are_consecutive_and_ordered(spark, many_tasks):
    names = [
        None,
        "",
        " b",
        "B",
        "a",
        "é",
        "￦",
        "🚉",
        *(f"n{i:03}" for i in range(300)),
    ]
    expected = [None, *sorted(names[1:])]
    df = make_df(
        spark, [(name,) for name in reversed(names)], "name string"
    ).repartition(5)
    numbered_df = with_global_row_number(df, ["name"], "number", first=1)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert list(map(tuple, numbered_df.collect())) == [
        (n, i) for i, n in enumerate(expected, 1)
    ]


def test_global_row_number_handles_empty_input(spark):
    assert with_global_row_number(spark.range(0), ["id"], "number").collect() == []


def test_finds_skewed_keys_above_threshold(spark):
    df = make_df(spark, make_skewed_groups(), "name string, value int")
    assert collect_sorted_tuples(find_skewed_keys(df, ["name"], rows_per_task=20)) == [
        ("also hot",),
        ("hot",),
    ]
    assert find_skewed_keys(df, ["name"], rows_per_task=200) is None


def test_skewed_groups_are_numbered_across_partitions(spark, many_tasks):
    rows = make_skewed_groups()
    df = make_df(spark, rows, "name string, value int")
    numbered_df = number_skewed_groups(df, ["name"], ["value"], "number")
    assert (
        len(
            set(
                collect_sorted_tuples(
                    numbered_df.filter("name = 'hot'").selectExpr(
                        "spark_partition_id()"
                    )
                )
            )
        )
        > 1
    )
    assert collect_sorted_tuples(numbered_df) == [
        (*row, row_number)
        for _, group in groupby(sorted(rows), key=lambda row: row[0])
        for row_number, row in enumerate(group, 1)
    ]


@pytest.mark.parametrize("rows_per_task", [1, 20, 1000])
def test_lead_value_preserves_pairs_across_block_boundaries(spark, rows_per_task):
    groups = [
        list(group)
        for _, group in groupby(make_skewed_groups(), key=lambda row: row[0])
    ]
    rows = [
        (name, i, value) for group in groups for i, (name, value) in enumerate(group, 1)
    ]
    result_df = with_lead_value(
        make_df(spark, rows, "name string, position int, value int"),
        ["name"],
        "position",
        "value",
        "following",
        rows_per_task,
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (*a, b[2]) for a, b in pairwise(rows) if a[0] == b[0]
    )
