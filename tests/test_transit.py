"""Tests and helpers for importing, exporting and analysing transit feeds."""

import csv
import random
from itertools import groupby

import pytest

from geoloom.operators.transit import lines, network
from geoloom.sources import feeds
from geoloom.storage import tables
from tests.building import make_df, collect_sorted_tuples, write_landing


def write_transit_landing(folder, rows_by_file: dict[str, list[dict]]) -> str:
    rows_by_feed = {
        feed: rows_by_file.get(name, []) for name, feed in feeds.GTFS_FEEDS.items()
    }
    return write_landing(folder, rows_by_feed)


@pytest.mark.parametrize("rows_per_task", [50, 1000])
def test_stop_ordering_is_independent_of_trip_length(spark, rows_per_task):
    rng = random.Random(2)
    stop_times = [
        (1, rng.choice("HHHHHHHabc"), rng.choice([None, *range(-5, 25)]), load_seq)
        for load_seq in range(300)
    ]
    stop_times_df = make_df(
        spark,
        stop_times,
        "feed_id long, trip_id string, stop_sequence int, load_seq long",
    )
    ordered_df = lines.order_stop_times(stop_times_df, stop_times_df, rows_per_task)

    latest_by_key = {
        (trip, stop_seq is None, load_seq if stop_seq is None else stop_seq): load_seq
        for _, trip, stop_seq, load_seq in stop_times
    }
    assert collect_sorted_tuples(ordered_df, "trip_id", "stop_order", "load_seq") == [
        (trip, stop_order, latest_by_key[key])
        for trip, keys in groupby(sorted(latest_by_key), key=lambda key: key[0])
        for stop_order, key in enumerate(keys, 1)
    ]


@pytest.mark.parametrize("rows_per_task", [2, 1000])
def test_stop_patterns_are_compared_elementwise(spark, rows_per_task):
    stops = {"1": ["a>b", "c", "d"], "2": ["a", "b>c", "d"], "3": ["d", "c", "a>b"]}
    stops["10"] = stops["2"]
    stop_times = [
        (1, trip, n, stop) for trip in stops for n, stop in enumerate(stops[trip], 1)
    ]
    trips = [(1, trip, "r") for trip in stops]
    patterns_df = network.find_stop_patterns(
        make_df(
            spark,
            stop_times[::-1],
            "feed_id bigint, trip_id string, stop_order int, stop_id string",
        ),
        make_df(spark, trips, "feed_id bigint, trip_id string, route_id string"),
        rows_per_task,
    )
    assert collect_sorted_tuples(
        patterns_df, "first_trip_id", "trip_count", "stop_count", "stop_ids"
    ) == [
        ("1", 1, 3, "a>b>c>d"),
        ("10", 2, 3, "a>b>c>d"),
        ("3", 1, 3, "d>c>a>b"),
    ]


def test_display_band_boundaries(spark):
    distances_df = make_df(
        spark, [(199.9,), (200.0,), (200.1,), (500.0,), (500.1,)], "distance_km double"
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(network.with_display_band(distances_df))
    ] == [
        (5000, 50000),
        (5000, 100000),
        (50000, 100000),
        (50000, 100000),
        (50000, 1500000),
    ]
    long_haul_df = network.with_display_band(distances_df, long_haul=True)
    assert {row[1:] for row in collect_sorted_tuples(long_haul_df)} == {
        (50000, 1500000)
    }
