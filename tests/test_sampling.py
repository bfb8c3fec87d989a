"""Tests for random sampling: sample size, uniformity and reproducibility."""

import math
from collections import Counter

import pytest

from geoloom.operators.models.features import with_train_test_split
from geoloom.operators.transit import sampling
from geoloom.plans.models.features import train_test_split
from geoloom.plans.weather.loads import clean_daily
from tests.building import collect_sorted_tuples


def make_skewed_trips(spark, num_trips: int, num_partitions: int = 4):
    """Build a skewed DataFrame with three trips on one route and all the rest on another."""
    return spark.range(0, num_trips, numPartitions=num_partitions).selectExpr(
        "1L AS feed_id",
        "'A' AS agency_id",
        "if(id < 3, 'quiet', 'busy') AS route_id",
        "string(id) AS trip_id",
    )


def assert_uniform(counts: Counter, num_classes: int) -> None:
    expected = counts.total() / num_classes
    assert len(counts) == num_classes
    assert all(
        abs(count - expected) < 4 * math.sqrt(expected) for count in counts.values()
    )


@pytest.mark.parametrize("cap", [400, 1500])
def test_cap_per_route_downsamples_uniformly_and_deterministically(spark, cap):
    sampled_rows = collect_sorted_tuples(
        sampling.cap_per_route(make_skewed_trips(spark, 8000), cap, seed=1)
    )
    busy_rows = sampled_rows[:cap]
    quiet_rows = sampled_rows[cap:]
    assert [row[1:3] for row in busy_rows] == [
        ("busy", slot) for slot in range(1, cap + 1)
    ]
    assert sorted(row[3:] for row in quiet_rows) == [("0", 3), ("1", 3), ("2", 3)]
    assert len({row[3] for row in busy_rows}) == cap and {
        row[4] for row in busy_rows
    } == {7997}
    assert_uniform(Counter(int(row[3]) // 2000 for row in busy_rows), 4)
    assert (
        collect_sorted_tuples(
            sampling.cap_per_route(make_skewed_trips(spark, 8000, 7), cap, seed=1)
        )
        == sampled_rows
    )
    assert (
        collect_sorted_tuples(
            sampling.cap_per_route(make_skewed_trips(spark, 8000), cap, seed=2)
        )
        != sampled_rows
    )


def test_draws_are_uniform_and_independent(spark):
    trips_df = spark.range(3 * 900).selectExpr(
        "id div 3 AS feed_id",
        "'A' AS agency_id",
        "'r' AS route_id",
        "string(id % 3) AS trip_id",
    )
    draws = collect_sorted_tuples(
        sampling.sample_per_agency(trips_df, 2, seed=1), "feed_id", "draw_no", "trip_id"
    )
    assert [row[:2] for row in draws] == [
        (feed_id, draw_no) for feed_id in range(900) for draw_no in (1, 2)
    ]
    assert_uniform(Counter((a[2], b[2]) for a, b in zip(draws[::2], draws[1::2])), 9)
    resampled_df = sampling.sample_per_agency(trips_df.repartition(3), 2, seed=1)
    assert collect_sorted_tuples(resampled_df, "feed_id", "draw_no", "trip_id") == draws


def test_split_holds_out_ten_percent_per_station_and_date(spark):
    daily_df = spark.range(200 * 300).selectExpr(
        "string(id % 200) AS station_id",
        "date_from_unix_date(int(id div 200)) AS measure_date",
    )
    test_rows = collect_sorted_tuples(
        with_train_test_split(daily_df).filter("subset = 'test'")
    )
    assert len(test_rows) == pytest.approx(6000, abs=300)
    assert_uniform(Counter(station for station, _, _ in test_rows), 200)
    assert_uniform(Counter(day for _, day, _ in test_rows), 300)
    station_test_df = with_train_test_split(
        daily_df.filter("station_id = '7'").repartition(3)
    ).filter("subset = 'test'")
    assert collect_sorted_tuples(station_test_df) == [
        row for row in test_rows if row[0] == "7"
    ]
