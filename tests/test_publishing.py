"""Tests for publishing exports to stable paths, as seen by readers that don't use the library."""

from itertools import count

import pytest

from geoloom.plans.maintenance import list_unused_export_runs
from geoloom.plans.weather.exports import export_ngsi_stations
from geoloom.sources import feeds
from geoloom.storage.files import Folder
from geoloom.storage.publishing import Export
from tests.building import to_local_path, collect_sorted_tuples, write_landing


def publish(export: Export, file_name: str) -> None:
    with export.new_run() as folder:
        (to_local_path(folder) / file_name).touch()


def test_only_successful_runs_are_published(spark, tmp_path, monkeypatch):
    def list_published_files() -> list[str]:
        return [path.name for path in (tmp_path / "current").iterdir()]

    export = Export(spark, str(tmp_path))
    original_rename = Folder.rename
    assert not export.exists()
    publish(export, "first")
    with pytest.raises(InterruptedError), export.new_run() as folder:
        (to_local_path(folder) / "half written").touch()
        raise InterruptedError
    assert list_published_files() == ["first"]

    def fail_on_draft_rename(export_dir, name, new_name):
        if "draft" in name:
            raise InterruptedError
        original_rename(export_dir, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", fail_on_draft_rename)
        publish(export, "almost")
    assert list_published_files() == ["first"]
    publish(export, "second")
    assert list_published_files() == ["second"]


def test_superseded_run_is_hidden_and_listed_as_unused(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    for station_ids in ("ABC", "D"):
        inventory = {
            feeds.STATION_INVENTORY: [{"indicativo": name} for name in station_ids]
        }
        export_ngsi_stations(
            spark, write_landing(tmp_path / station_ids, inventory), warehouse
        )

    export_dir = f"{warehouse}/exports/export_ngsi_stations"
    assert spark.read.text(f"{export_dir}/current").count() == 1
    assert spark.read.text(export_dir, recursiveFileLookup=True).count() == 1
    ((name, folder),) = collect_sorted_tuples(
        list_unused_export_runs(spark, str(tmp_path), warehouse)
    )
    assert name == "export_ngsi_stations" and spark.read.text(folder).count() == 3


def publish_maps(export: Export, content: str, *names: str) -> None:
    with export.new_documents() as folder:
        for name in names:
            (to_local_path(folder) / name).parent.mkdir(exist_ok=True)
            (to_local_path(folder) / name).write_text(content)


def inject_file_failures(monkeypatch, first_failure: int) -> None:
    """Simulate a killed process by failing every file operation from index `first_failure` on."""
    call_counter = count()

    def wrap_with_failure(operation):
        def wrapper(*args):
            if next(call_counter) >= first_failure:
                raise InterruptedError
            return operation(*args)

        return wrapper

    for name in ("create_folder", "exists", "files", "rename", "replace"):
        monkeypatch.setattr(Folder, name, wrap_with_failure(getattr(Folder, name)))


def test_published_maps_stay_available_when_any_file_operation_fails(
    spark, tmp_path, monkeypatch
):
    def read_maps(folder) -> dict[str, str]:
        return {
            str(path.relative_to(folder)): path.read_text()
            for path in folder.rglob("*.kml")
        }

    common_files = ("a.kml", "transit/b.kml", "transit/c.kml")
    for first_failure in count():
        export_dir = tmp_path / str(first_failure)
        export = Export(spark, str(export_dir))
        publish_maps(export, "old", *common_files, "transit/gone.kml")
        try:
            with monkeypatch.context() as patch:
                inject_file_failures(patch, first_failure)
                publish_maps(export, "new", *common_files, "more/d.kml")
            break
        except InterruptedError:
            published_maps = read_maps(export_dir / "current")
            assert all(published_maps[name] in ("old", "new") for name in common_files)
            assert published_maps["transit/gone.kml"] == "old"

    assert first_failure > 10
    assert read_maps(export_dir / "current") == dict.fromkeys(
        [*common_files, "more/d.kml"], "new"
    )
    unused_run_maps = [read_maps(to_local_path(run)) for run in export.unused_runs()]
    assert unused_run_maps == [
        {},
        dict.fromkeys([*common_files, "transit/gone.kml"], "old"),
    ]


def test_retention_never_lists_the_only_copy(spark, tmp_path, monkeypatch):
    missing_export_count = 0
    for first_failure in range(6):
        export = Export(spark, str(tmp_path / str(first_failure)))
        publish(export, "first")
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_file_failures(patch, first_failure)
            publish(export, "second")
        missing_export_count += not export.exists()
        assert export.exists() or not export.unused_runs()
    assert missing_export_count


def test_hadoop_replace_overwrites_existing_file(spark, tmp_path):
    for name in ("old", "new"):
        (tmp_path / name).write_text(name)
    Folder(spark, tmp_path)._replace_through_hadoop("new", "old")
    assert [path.read_text() for path in tmp_path.iterdir()] == ["new"]


def test_local_replace_does_not_call_hadoop(spark, tmp_path, monkeypatch):
    (tmp_path / "draft").write_text("new")
    folder = Folder(spark, tmp_path)
    monkeypatch.setattr(folder, "_fs", None)
    folder.replace("draft", "current/transit/map")
    assert (tmp_path / "current/transit/map").read_text() == "new"
