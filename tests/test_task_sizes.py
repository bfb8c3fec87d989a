"""Tests that task count, not task size, grows with input, even with few shuffle partitions set."""

import re

import pytest

from geoloom import session
from geoloom.operators.transit import network
from geoloom.plans.transit import exports, reports
from geoloom.plans.transit import recipes as transit
from geoloom.plans.weather.reports import metric_series
from geoloom.plans.workspace import Workspace
from geoloom.sources.landing import LandingReader
from tests.building import Site, get_physical_plan

INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_min_trip_partitions(df) -> int:
    """Return the smallest initial partition count of any shuffle on trip_id."""
    partition_counts = re.findall(
        r"hashpartitioning\(.*trip_id.*, (\d+)\)", get_physical_plan(df)
    )
    return min(map(int, partition_counts))


@pytest.fixture
def tiny_tasks(spark, configure, monkeypatch):
    """Configure one shuffle partition and a task size far smaller than the sample tables."""
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    for setting, value in session.TASK_SETTINGS.items():
        configure(setting, str(value))
    monkeypatch.setattr(session, "TASK_BYTES", 16 << 10)
    yield
    session.tune_shuffle_partitions(spark, 0)


def test_stop_time_partitions_scale_with_input(spark, landing, tiny_tasks):
    stop_times_df = Workspace(spark, landing).rows(transit.stop_times)
    counts_df = (
        stop_times_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_small_input_restores_session_partition_count(spark):
    session.tune_shuffle_partitions(spark, 100 * session.TASK_BYTES)
    assert spark.conf.get(INITIAL_PARTITIONS_CONF) == "100"
    session.tune_shuffle_partitions(spark, 0)
    assert spark.conf.get(INITIAL_PARTITIONS_CONF, None) is None


def test_user_configured_partition_count_is_preserved(spark, configure):
    configure(INITIAL_PARTITIONS_CONF, "5")
    session.tune_shuffle_partitions(spark, 100 * session.TASK_BYTES)
    assert spark.conf.get(INITIAL_PARTITIONS_CONF) == "5"


def test_metric_series_writes_multiple_files_without_splitting_stations(
    spark, landing, tiny_tasks
):
    series_df = metric_series(spark, landing)
    station_files_df = series_df.selectExpr(
        "station_id", "input_file_name()"
    ).distinct()
    assert len(series_df.inputFiles()) > 1
    assert station_files_df.count() == series_df.select("station_id").distinct().count()


@pytest.mark.parametrize(
    "job",
    [
        reports.segment_coverage,
        reports.network_stops,
        reports.network_edges,
        reports.densify_segments,
        reports.network_extent,
    ],
)
def test_segment_partitions_scale_with_input(spark, landing, tiny_tasks, job):
    assert get_min_trip_partitions(job(spark, landing)) > 1


def test_network_kml_writes_stop_times_in_multiple_tasks(
    spark, landing, tiny_tasks, tmp_path
):
    harness = Site(spark, landing, str(tmp_path))
    harness.run(exports.transit_network_kml)
    assert len(harness.warehouse.read(transit.stop_times.table).inputFiles()) > 1


def test_network_components_builds_edges_in_multiple_tasks(
    spark, landing, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(network, "connected_components", lambda nodes, edges, _: edges)
    assert get_min_trip_partitions(reports.network_components(spark, landing)) > 1


def test_landing_size_uses_estimated_compressed_size_for_json(spark, tmp_path):
    (tmp_path / "daily_records").mkdir()
    for name in ("daily_records/1.json", "gtfs_stops.parquet", "unrelated.parquet"):
        (tmp_path / name).write_bytes(bytes(800))
    assert LandingReader(spark, str(tmp_path)).size() == 900


def test_densified_segment_partitions_scale_with_input(spark, landing, tiny_tasks):
    points_df = reports.densify_segments(spark, landing, points=2)
    assert points_df.selectExpr("spark_partition_id()").distinct().count() > 1
