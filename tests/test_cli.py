"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from geoloom import cli
from tests.building import to_local_path

FOLDER_ARGS = ["--landing", "in", "--warehouse", "out"]


def parse(job: str, *options: str):
    return cli.build_parser().parse_args([job, *FOLDER_ARGS, *options])


def test_scheduled_jobs_default_to_the_current_date():
    assert abs((parse("last_week_quakes_kmz").today - date.today()).days) <= 1


@pytest.mark.parametrize("option", ["--box=1,2,3", "--since=yesterday", "--since="])
def test_rejects_malformed_option(option):
    with pytest.raises(SystemExit):
        parse("quakes_since", option)


def test_main_runs_job_and_writes_output(spark, landing, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    folder_args = ["--landing", landing, "--warehouse", str(tmp_path)]
    cli.main(
        ["export_ngsi_stations", *folder_args, "--output", str(tmp_path / "result")]
    )
    export_path = to_local_path(json.loads(capsys.readouterr().out)["folder"])
    exported_count = spark.read.text(str(export_path)).count()
    assert exported_count == spark.read.parquet(str(tmp_path / "result")).count() > 0
