"""Tests for weather clustering, with assignments and costs recomputed in NumPy."""

import numpy as np
import pytest

from geoloom.metrics import CORE_METRICS
from geoloom.operators.models import clustering
from geoloom.plans.models.clusters import summarize_clusters, cluster_weather
from geoloom.plans.models.features import assemble_features
from geoloom.plans.weather.loads import clean_daily, ingest_stations
from tests.building import make_df, collect_sorted_tuples


def to_feature_matrix(rows) -> np.ndarray:
    return np.array(
        [[row[metric] for metric in CORE_METRICS] for row in rows], dtype=float
    )


def get_cluster_summary(spark, values: list[float], k: int) -> list[tuple]:
    points_df = make_df(
        spark, [([value] * 7,) for value in values], "features array<double>"
    )
    summary_df = clustering.summarize(*clustering.cluster(points_df, k))
    return collect_sorted_tuples(
        summary_df, "max_temp", "day_count", "cost", "total_cost"
    )


def test_finds_well_separated_clusters(spark):
    assert get_cluster_summary(spark, [0, 2, 100, 100, 500], k=3) == [
        (1, 2, 14, 14),
        (100, 2, 0, 14),
        (500, 1, 0, 14),
    ]


def test_handles_single_cluster_and_fewer_points_than_k(spark):
    assert get_cluster_summary(spark, [1, 3], k=1) == [(2, 2, 14, 14)]
    assert get_cluster_summary(spark, [4, 4], k=5) == [(4, 2, 0, 0)]
    assert get_cluster_summary(spark, [], k=5) == []
