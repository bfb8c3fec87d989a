"""Tests for the daily merge of a reloaded earthquake catalogue."""

import json
from datetime import date

import pytest

from geoloom.operators.quakes.catalogue import parse_features
from geoloom.plans.quakes.loads import daily_quake_changes
from geoloom.sources import feeds
from geoloom.storage import tables
from geoloom.storage.warehouse import Warehouse
from tests.building import (
    Site,
    epoch_ms,
    make_feature,
    make_feed_df,
    collect_sorted_tuples,
)

LONG_AGO, LAST_YEAR, THIS_YEAR = map(
    epoch_ms, ("2020-06-01", "2023-12-31", "2024-01-02")
)


def write_reload_landing(folder, *parts: list[dict]) -> str:
    (folder / "quake_features").mkdir(parents=True)
    for part_number, rows in enumerate(parts, 999):
        collection = {"features": [json.loads(row["feature"]) for row in rows]}
        (folder / "quake_features" / f"1_{part_number}.geojson").write_text(
            json.dumps(collection)
        )
    return str(folder)


def test_daily_quake_changes_is_idempotent(spark, tmp_path, monkeypatch):
    history = [make_feature("ancient", LONG_AGO), make_feature("moved", LAST_YEAR)]
    history += [make_feature(name, THIS_YEAR) for name in ("same", "nulled", "spoiled")]
    first_part = [
        make_feature("same", THIS_YEAR, mag=9.0),
        make_feature("spoiled", THIS_YEAR, place=""),
    ]
    last_part = [
        make_feature(name, THIS_YEAR) for name in ("same", "moved", "new", "new")
    ]
    landing = write_reload_landing(
        tmp_path, first_part, [*last_part, make_feature("nulled", THIS_YEAR, mag=None)]
    )
    harness = Site(spark, landing, str(tmp_path / "warehouse"))
    events_df = parse_features(make_feed_df(spark, feeds.QUAKE_FEATURES, history))
    harness.warehouse.replace(tables.EARTHQUAKE, events_df)
    files_before = harness.warehouse.read(tables.EARTHQUAKE).inputFiles()

    def fail_upsert(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "upsert", fail_upsert)
        harness.run(daily_quake_changes)
    for _ in range(2):
        report_df = harness.run(daily_quake_changes).selectExpr(
            "event_id",
            "outcome",
            "magnitude",
            "previous_magnitude",
            "unix_millis(previous_time)",
        )
        assert collect_sorted_tuples(report_df) == [
            ("ancient", "kept", 3, None, None),
            ("moved", "revised", 3, 3, LAST_YEAR),
            ("new", "inserted", 3, None, None),
            ("nulled", "revised", None, 3, THIS_YEAR),
            ("same", "unchanged", 3, None, None),
            ("spoiled", "kept", 3, None, None),
        ]
    (unchanged_file,) = set(files_before) & set(
        harness.warehouse.read(tables.EARTHQUAKE).inputFiles()
    )
    assert "year=2020" in unchanged_file

    next_landing = write_reload_landing(
        tmp_path / "next", [*last_part, make_feature("new", THIS_YEAR, depth=1.0)]
    )
    daily_quake_changes(
        spark, next_landing, harness.warehouse.folder.path, today=date(2024, 3, 11)
    )
    changes_df = harness.warehouse.read(tables.QUAKE_CHANGES)
    assert collect_sorted_tuples(
        changes_df.selectExpr("day(change_date)", "event_id", "outcome")
    ) == [
        (10, "moved", "revised"),
        (10, "new", "inserted"),
        (10, "nulled", "revised"),
        (11, "new", "revised"),
    ]
