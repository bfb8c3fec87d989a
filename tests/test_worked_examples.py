"""Tests that run jobs on a small shared landing dataset and check hand-computed results."""

import math
from datetime import date, datetime

import pytest

from geoloom.plans import maintenance
from geoloom.plans.models import features, regressions
from geoloom.plans.quakes import reports as quake_reports
from geoloom.plans.transit import reports as transit_reports
from geoloom.plans.weather import loads, reports
from geoloom.sources import feeds
from tests.building import (
    Site,
    epoch_ms,
    make_feature,
    collect_sorted_tuples,
    write_landing,
)
from tests.odd_rows import gtfs_lines

KM_PER_DEGREE = 6371.009 * math.pi / 180
FEBRUARY = datetime(2024, 2, 20)
MARCH = datetime(2024, 3, 5)


def day(load_seq, landed_at, station_id, measure_date, tmax) -> dict:
    fields = {"fecha": measure_date, "tmax": tmax, "tmed": "5", "tmin": "1"}
    return {
        "load_seq": load_seq,
        "landed_at": landed_at,
        "indicativo": station_id,
        **fields,
    }


def make_stop_time(trip_id: str, stop_id: str, hour: int) -> tuple:
    return trip_id, stop_id, f"{hour}:00:00", f"{hour}:01:00", str(hour)


TRANSIT = {
    "agency": [("a", "https://a.example", "A", "UTC")],
    # "week" runs Mondays and Wednesdays from Monday, March 4 to Monday, March 11.
    # "none" has an end date before its start date.
    "calendar": [
        ("week", *"1010000", "20240304", "20240311"),
        ("none", *"1111111", "20240302", "20240301"),
    ],
    "calendar_dates": [
        *(
            ("week", "20240304", "1"),
            ("week", "20240306", "2"),
            ("week", "20240320", "1"),
        ),
        ("fair", "20240311", "1"),
    ],
    "stops": [
        ("p", "P", "0", "0"),
        ("q", "Q", "0", "1"),
        ("r", "R", "3", "1"),
        ("s", "S", "9", "9"),
    ],
    "routes": [("line", "3", None, None, "a")],
    "trips": [
        ("10", "line", "week"),
        ("2", "line", "fair"),
        ("3", "line", "none"),
        ("4", "line", "week"),
    ],
    "stop_times": [
        *(make_stop_time("10", "q", 8), make_stop_time("10", "r", 25)),
        *(make_stop_time("2", "p", 6), make_stop_time("2", "q", 7)),
        make_stop_time("3", "s", 1),
    ],
}
LANDED_ROWS = {
    feeds.STATION_INVENTORY: [
        {
            "indicativo": "A",
            "nombre": "Vale",
            "provincia": "North",
            "latitud": "413000N",
        },
        {"indicativo": "B", "nombre": "Vale", "provincia": "East"},
        {"indicativo": "C", "nombre": "alto", "provincia": "North"},
        {"indicativo": "D"},
    ],
    feeds.DAILY_RECORDS: [
        *[day(1, FEBRUARY, "A", "2024-01-01", "10")] * 2,
        day(2, FEBRUARY, "A", "2024-01-02", "99"),
        day(3, FEBRUARY, "Z", "junk", "1"),
        day(4, FEBRUARY, "B", "2024-01-01", "7"),
        day(5, MARCH, "A", "2024-01-02", "12"),
        day(6, MARCH, "A", "2024-01-03", "20"),
        day(7, MARCH, "B", "2024-01-01", None),
        day(8, MARCH, "B", "2024-02-30", "1"),
    ],
    feeds.MONTHLY_RECORDS: [],
    feeds.QUAKE_FEATURES: [
        make_feature("b", epoch_ms("2023-01-01"), mag=5),
        make_feature("a", epoch_ms("2023-01-31T23:59:59"), mag=5),
        make_feature("c", epoch_ms("2023-01-15"), mag=-6),
        make_feature("d", epoch_ms("2023-01-15"), mag=None),
        make_feature("e", epoch_ms("2024-01-01"), lon=-10, lat=-5, mag=2),
    ],
    **{
        feeds.GTFS_FEEDS[name]: gtfs_lines(name, 1, *rows)
        for name, rows in TRANSIT.items()
    },
}


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("worked"), LANDED_ROWS)


@pytest.fixture
def run(spark, landing_dir, tmp_path):
    return Site(spark, landing_dir, str(tmp_path)).run


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def test_daily_batch_upsert_outcomes(run):
    assert collect_sorted_tuples(
        run(loads.upsert_daily_batch), "station_id", "max_temp", "outcome"
    ) == [
        ("A", 10, "kept"),
        ("A", 12, "replaced"),
        ("A", 20, "inserted"),
        ("B", None, "replaced"),
    ]


def test_load_audit(run):
    assert collect_sorted_tuples(run(loads.daily_load_audit)) == [
        (FEBRUARY.date(), 5, 1, 1, 0, 2, 1),
        (MARCH.date(), 4, 0, 0, 1, 0, 3),
    ]


def test_station_directory(run):
    directory_rows = collect_sorted_tuples(
        run(reports.station_directory), "list_no", "station_id"
    )
    assert directory_rows == [(1, "D"), (2, "B"), (3, "A"), (4, "C")]


def test_station_profiles_and_limits(run):
    profiles_df = run(reports.station_profiles)
    assert collect_sorted_tuples(
        profiles_df, "station_id", "statistic", "max_temp", "precip"
    ) == [
        *(("A", "avg", 14, 0), ("A", "max", 20, 0), ("A", "min", 10, 0)),
        *(("B", statistic, None, 0) for statistic in ("avg", "max", "min")),
    ]
    columns = (
        "name",
        "latitude",
        "max_max_temp",
        "avg_max_temp",
        "min_max_temp",
        "max_wind_streak",
    )
    limits = collect_sorted_tuples(run(reports.limits_lookup, station_id="A"), *columns)
    assert limits == [("Vale", 41.5, 20, 14, 10, None)]


def test_label_indexing(run):
    assert collect_sorted_tuples(run(features.index_labels)) == [
        ("province", "East", 1, 1),
        ("province", "North", 3, 0),
        ("station", "A", 3, 0),
        ("station", "B", 1, 1),
    ]


def test_next_day_forecast(run):
    # The training pairs are (10, 12) and (12, 20), so var(x) = 1 and cov(x, y) = sd(y) = 4.
    slope = 4 / (1 + 0.1 / 4)
    forecasts_df = run(regressions.forecast_next_day).filter(
        "metric IN ('max_temp', 'med_temp')"
    )
    assert collect_sorted_tuples(forecasts_df) == approx_rows(
        [
            (
                "A",
                "max_temp",
                2,
                slope,
                16 - 11 * slope,
                date(2024, 1, 4),
                16 + 9 * slope,
            ),
            ("A", "med_temp", 2, 0, 5, date(2024, 1, 4), 5),
        ]
    )


def test_table_counts(run):
    assert {
        count
        for _, count in collect_sorted_tuples(
            run(maintenance.table_counts, stored_only=True)
        )
    } == {0}
    assert dict(collect_sorted_tuples(run(maintenance.table_counts))) == {
        "station": 4,
        "daily_measurement": 4,
        "clean_daily_measurement": 4,
        "monthly_measurement": 0,
        "station_limits": 2,
        "earthquake": 5,
        "regression_report": 2,
        "province_prediction": 1,
    }


def test_heat_points_and_cell_summary(run):
    points = collect_sorted_tuples(
        run(quake_reports.quake_heat_points), "event_id", "magnitude", "weight"
    )
    assert points == [("a", 5, 5), ("b", 5, 5), ("c", -6, -6), ("d", 0, 1)]
    assert collect_sorted_tuples(run(quake_reports.quake_cell_summary)) == [
        (date(2023, 1, 1), 1, 2, 4, 1, 2, 1, 5, "a"),
        (date(2024, 1, 1), 12, 5, 1, 1, 0, 0, 2, "e"),
    ]


def test_network_stops_and_densified_segments(run):
    segment_lengths = collect_sorted_tuples(
        run(transit_reports.network_stops), "stop_id", "first_segment_km"
    )
    assert segment_lengths == approx_rows(
        [("p", KM_PER_DEGREE), ("q", 3 * KM_PER_DEGREE), ("r", 3 * KM_PER_DEGREE)]
    )
    densified_df = run(transit_reports.densify_segments, points=2)
    assert collect_sorted_tuples(
        densified_df, "from_stop_id", "point_no", "lat", "lon", "step_km"
    ) == approx_rows(
        [
            ("p", 0, 0, 0, KM_PER_DEGREE / 2),
            ("p", 1, 0, 0.5, KM_PER_DEGREE / 2),
            ("q", 0, 0, 1, 1.5 * KM_PER_DEGREE),
            ("q", 1, 1.5, 1, 1.5 * KM_PER_DEGREE),
        ]
    )


def test_service_days(run):
    service_days_df = run(transit_reports.route_service_days).drop(
        "feed_id", "route_id"
    )
    assert collect_sorted_tuples(service_days_df) == [
        (date(2024, 3, 4), "a", 2, 8 * 3600 + 60, 25 * 3600),
        (date(2024, 3, 11), "a", 3, 6 * 3600 + 60, 25 * 3600),
        (date(2024, 3, 20), "a", 2, 8 * 3600 + 60, 25 * 3600),
    ]
