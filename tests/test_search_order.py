"""Tests that every search orders events by time and breaks ties by event ID."""

import random
from datetime import date

import pytest

from geoloom.plans.defaults import Period
from geoloom.plans.quakes import searches
from geoloom.sources import feeds
from tests.building import Site, epoch_ms, make_feature, write_landing

PERIOD = Period(date(2023, 12, 31), date(2024, 1, 3))
TIMES = [
    epoch_ms("2023-12-31T23:59:59.999"),
    epoch_ms("2024-01-01"),
    epoch_ms("2024-01-02"),
]
EXPECTED_ORDER = [
    (time, f"{prefix}{9 - i}") for i, time in enumerate(TIMES) for prefix in "1BZaé"
]


@pytest.fixture(scope="module")
def scattered(spark, tmp_path_factory) -> Site:
    """Return a harness with events in random order and random grid cells (the table's sort key)."""
    folder = tmp_path_factory.mktemp("order")
    rng = random.Random(1)
    events = [
        make_feature(event_id, time, lon=rng.uniform(-180, 180))
        for time, event_id in EXPECTED_ORDER
    ]
    rng.shuffle(events)
    return Site(
        spark, write_landing(folder, {feeds.QUAKE_FEATURES: events}), str(folder)
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (searches.quakes_since, {"box": None}),
        (searches.quakes_interval, {"period": PERIOD, "box": None}),
        (searches.quakes_since_grid, {"cells": None}),
        (searches.quakes_interval_grid, {"period": PERIOD, "cells": None}),
        (searches.quakes_approx_box, {"period": PERIOD, "box": None}),
        (searches.quakes_last_week, {"today": PERIOD.last}),
    ],
)
def test_results_are_ordered_by_time_then_id(scattered, job, options):
    actual_ids = [row.event_id for row in scattered.run(job, **options).collect()]
    assert actual_ids == [event_id for _, event_id in EXPECTED_ORDER]
