"""Tests for weather operators against hand-computed results, and for weather job options."""

import json
from datetime import date, datetime

import pytest

from geoloom.operators.weather import cleaning, records
from geoloom.plans.weather import loads
from geoloom.sources import feeds
from geoloom.storage import tables
from geoloom.storage.warehouse import Warehouse
from geoloom.streaming import jobs as streams
from tests.building import (
    Site,
    make_df,
    make_feed_df,
    collect_sorted_tuples,
    write_landing,
)


def make_daily_record(
    station_id, measure_date, landed_on="2024-02-20", **fields
) -> dict:
    landed_at = datetime.fromisoformat(landed_on)
    return {
        "indicativo": station_id,
        "fecha": measure_date,
        "landed_at": landed_at,
        **fields,
    }


def test_imputation_uses_station_mean_and_is_idempotent(spark):
    raw_records = [
        make_daily_record("A", "2024-01-01", tmax="500"),
        make_daily_record("A", "2024-01-01", tmax="10"),
        make_daily_record("A", "2024-01-02"),
        make_daily_record("A", "2024-01-05", tmax="20", dir=""),
        make_daily_record("B", "2024-01-01"),
    ]
    stations_df = make_df(spark, [("A",), ("B",)], "station_id string")
    daily_df = records.parse_daily(
        make_feed_df(spark, feeds.DAILY_RECORDS, raw_records), stations_df
    )
    imputed_df = cleaning.impute_missing_values(daily_df)
    columns = (
        "max_temp",
        "min_temp",
        "max_pressure",
        "wind_med_vel",
        "wind_streak",
        "wind_dir",
    )
    assert collect_sorted_tuples(imputed_df, "station_id", *columns) == [
        ("A", 10, None, 0, 0, None, "0.0"),
        ("A", 15, None, 0, 0, None, "0.0"),
        ("A", 20, None, 0, 0, None, ""),
        ("B", None, None, 0, 0, None, "0.0"),
    ]
    assert collect_sorted_tuples(
        cleaning.impute_missing_values(imputed_df)
    ) == collect_sorted_tuples(imputed_df)


def test_weekly_refresh_recovers_from_interruption_and_recomputes_imputed_values(
    spark, tmp_path, monkeypatch
):
    raw_records = [
        make_daily_record("A", "2023-12-31"),
        make_daily_record("A", "2024-01-01", tmax="10"),
        make_daily_record("A", "2024-01-02", tmax="90"),
        make_daily_record("A", "2024-01-02", "2024-03-05", tmax="30"),
    ]
    rows_by_feed = {
        feeds.STATION_INVENTORY: [{"indicativo": "A"}],
        feeds.DAILY_RECORDS: raw_records,
    }
    harness = Site(
        spark, write_landing(tmp_path, rows_by_feed), str(tmp_path / "warehouse")
    )
    original_replace = Warehouse.replace

    def fail_on_limits_write(warehouse, table, new_rows):
        if table is tables.STATION_LIMITS:
            raise InterruptedError
        original_replace(warehouse, table, new_rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace", fail_on_limits_write)
        harness.run(loads.weekly_weather_refresh)
    assert collect_sorted_tuples(
        harness.warehouse.read(tables.CLEAN_DAILY), "max_temp"
    ) == [(10,), (50,), (90,)]

    summary_df = harness.run(loads.weekly_weather_refresh)
    assert collect_sorted_tuples(summary_df) == [
        ("A", 3, date(2023, 12, 31), date(2024, 1, 2), 13, 30, None, None, 0, 5)
    ]
    assert collect_sorted_tuples(
        harness.warehouse.read(tables.CLEAN_DAILY), "max_temp"
    ) == [(10,), (20,), (30,)]


def make_populated_harness(spark, base_dir) -> Site:
    """Build a harness with station A and one daily record already ingested.

    Station B and the daily and monthly records for A, B and unknown station C are landed only.
    """
    warehouse_dir = str(base_dir / "warehouse")
    historical_records = [make_daily_record("A", "2024-01-01", load_seq=1)]
    first_batch = {
        feeds.STATION_INVENTORY: [{"indicativo": "A"}],
        feeds.DAILY_RECORDS: historical_records,
    }
    for job in (loads.ingest_stations, loads.ingest_daily):
        job(spark, write_landing(base_dir / "first", first_batch), warehouse_dir)
    second_batch = {
        feeds.STATION_INVENTORY: [{"indicativo": "B"}],
        feeds.DAILY_RECORDS: [
            make_daily_record(station_id, "2024-01-01", "2024-03-05")
            for station_id in "ABC"
        ],
        feeds.MONTHLY_RECORDS: [
            make_daily_record(station_id, "2024-01") for station_id in "ABC"
        ],
    }
    return Site(spark, write_landing(base_dir / "second", second_batch), warehouse_dir)


@pytest.mark.parametrize(
    "job",
    [
        loads.ingest_daily,
        loads.ingest_monthly,
        loads.upsert_daily_batch,
        streams.stream_daily_ingest,
        streams.stream_refresh_derived,
    ],
)
def test_job_recognizes_stored_and_landed_stations(spark, tmp_path, job):
    assert collect_sorted_tuples(
        make_populated_harness(spark, tmp_path).run(job), "station_id"
    ) == [("A",), ("B",)]


def test_audit_recognizes_stored_and_landed_stations(spark, tmp_path):
    audit_df = make_populated_harness(spark, tmp_path).run(loads.daily_load_audit)
    assert collect_sorted_tuples(audit_df, "unknown_station", "rows_stored") == [(1, 2)]


def test_weekly_refresh_backfills_unprocessed_historical_records(spark, tmp_path):
    harness = make_populated_harness(spark, tmp_path)
    backfill_record = make_daily_record("B", "2020-01-01", landed_on="2020-02-01")
    write_landing(tmp_path / "second", {feeds.DAILY_RECORDS: [backfill_record]})
    summary_rows = collect_sorted_tuples(
        harness.run(loads.weekly_weather_refresh), "station_id", "first_date"
    )
    assert summary_rows == [("A", date(2024, 1, 1)), ("B", date(2020, 1, 1))]
