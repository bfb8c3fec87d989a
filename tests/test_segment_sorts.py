"""Tests that raw stop times are numbered and paired into segments with a single sort."""

import random
import re

import pytest

from geoloom.operators.transit import lines, network
from geoloom.plans.transit import reports
from tests.building import make_df, get_physical_plan, collect_sorted_tuples


def count_trip_sorts(df) -> int:
    """Count the sorts in the physical plan that order stop times within each trip."""
    sort_pattern = r"^Arguments: \[feed_id#\w+ ASC NULLS FIRST, trip_id#.*(sequence_rank|segment_no)#"
    return len(re.findall(sort_pattern, get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize("rows_per_task", [50, 1000])
def test_build_segments_matches_segments_from_ordered_stop_times(spark, rows_per_task):
    rng = random.Random(3)
    stop_times = [
        (
            1,
            rng.choice("HHHHHHHabc"),
            rng.choice([None, *range(90)]),
            seq,
            str(seq % 7),
            "A",
        )
        for seq in range(300)
    ]
    schema = (
        "feed_id long, trip_id string, stop_sequence int, load_seq long, stop_id string"
    )
    stop_times += [*stop_times[:20], (2, "single", 1, 300, "0", "B")]
    stop_times_df = make_df(spark, stop_times, f"{schema}, agency_id string")
    expected_df = network.segments(
        lines.order_stop_times(stop_times_df, stop_times_df), ["agency_id"]
    )
    actual_df = lines.build_segments(
        stop_times_df, stop_times_df, ["agency_id"], rows_per_task
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_segment_coverage_sorts_each_trip_once(spark, landing):
    assert count_trip_sorts(reports.segment_coverage(spark, landing)) == 1


def test_network_stops_sorts_each_trip_once(spark, landing):
    assert count_trip_sorts(reports.network_stops(spark, landing)) == 1


def test_network_edges_sorts_each_trip_once(spark, landing):
    assert count_trip_sorts(reports.network_edges(spark, landing)) == 1


def test_network_components_sorts_each_trip_once(spark, landing, monkeypatch):
    monkeypatch.setattr(network, "connected_components", lambda nodes, edges, _: edges)
    assert count_trip_sorts(reports.network_components(spark, landing)) == 1


def test_network_extent_sorts_each_trip_once(spark, landing):
    assert count_trip_sorts(reports.network_extent(spark, landing)) == 1
