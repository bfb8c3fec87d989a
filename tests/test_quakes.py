"""Tests and helpers for loading, backfilling, searching and aggregating earthquakes."""

import bisect
from collections import defaultdict
from datetime import date

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from geoloom.operators.quakes import catalogue
from geoloom.plans.quakes import loads
from geoloom.sources import feeds
from geoloom.storage import tables
from tests.building import epoch_ms, make_feature, make_feed_df, collect_sorted_tuples

LONGITUDES = st.one_of(st.floats(-180, 180), st.sampled_from(range(-180, 181, 30)))


def make_events(spark, *features):
    return catalogue.parse_features(
        make_feed_df(spark, feeds.QUAKE_FEATURES, list(features))
    )


def ids(events_df) -> str:
    return "".join(
        event_id for (event_id,) in collect_sorted_tuples(events_df, "event_id")
    )


@pytest.fixture(scope="module")
def events(spark):
    return make_events(
        spark,
        make_feature("a", epoch_ms("2024-01-01"), lon=170, lat=0),
        make_feature("b", epoch_ms("2024-01-09T23:59"), lon=-170, lat=10),
        make_feature("c", epoch_ms("2024-01-10T12:00"), lon=0, lat=5),
        make_feature("d", epoch_ms("2024-01-11"), lon=151, lat=19),
    ).checkpoint()


def test_load_skips_out_of_range_timestamps(spark):
    events_df = make_events(
        spark,
        make_feature("a", 2**63 - 1),
        make_feature("b", 2**70),
        make_feature("c", 0),
    )
    assert ids(events_df) == "c"


def test_backfill_changes_only_missing_cells(spark, warehouse, tmp_path):
    complete_df = make_events(
        spark,
        make_feature("a", 0, lon=-10, lat=30, place=None, mag=None),
        make_feature("b", 0, lon=200, lat=-95),
        make_feature("c", epoch_ms("2020-01-01")),
    ).checkpoint()
    nulled_cells = {
        name: expr(f"if(event_id = 'c', {name}, NULL)")
        for name in catalogue.CELL_COLUMNS
    }
    warehouse.replace(tables.EARTHQUAKE, complete_df.withColumns(nulled_cells))
    backfilled_df = loads.backfill_grid_cells(
        spark, str(tmp_path), warehouse.folder.path
    )
    assert collect_sorted_tuples(backfilled_df, "event_id", "quadrant") == [
        ("a", "12,3"),
        ("b", "0,8"),
        ("c", "1,2"),
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.EARTHQUAKE)
    ) == collect_sorted_tuples(tables.EARTHQUAKE.conform(complete_df))


def assert_within_rank_error(events: list[dict], estimates: list[dict]) -> None:
    events_by_cell = defaultdict(list)
    for event in events:
        events_by_cell[event["quadrant_x"], event["quadrant_y"]].append(event)
    assert len(estimates) == len(events_by_cell)
    for row in estimates:
        cell_events = events_by_cell[row["quadrant_x"], row["quadrant_y"]]
        assert row["event_count"] == len(cell_events)
        for measure in ("magnitude", "depth"):
            values = sorted(
                event[measure] for event in cell_events if event[measure] is not None
            )
            for quantile, estimate in (
                (0.5, row[f"{measure}_p50"]),
                (0.95, row[f"{measure}_p95"]),
            ):
                if not values:
                    assert estimate is None
                    continue
                ranks = range(
                    bisect.bisect_left(values, estimate),
                    bisect.bisect(values, estimate),
                )
                rank_error = min(
                    abs(rank + 1 - quantile * len(values)) for rank in ranks
                )
                assert rank_error <= 0.01 * len(values) + 1
