"""Tests for k-means on dictionary-encoded subvectors, using SQL and Python references."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from geoloom.llm import centroids, queries
from geoloom.llm.sql import VECTOR_CLUSTERS_SQL
from geoloom.llm.subvectors import SEGMENT_VECTORS, Segment
from tests.building import make_df, collect_sorted_tuples
from tests.comparing import assert_matches_sql, connect_duckdb

POINTS_SCHEMA = "vec_id bigint, point array<bigint>"


def reference_kmeans(rows: list[tuple], k: int, iterations: int) -> tuple[list, list]:
    def init_sort_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"0:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centre(point):
        distances = [
            sum((x - c) ** 2 for x, c in zip(point, centre)) for centre in centres
        ]
        return distances.index(min(distances)), min(distances)

    centres = [point for _, point in sorted(rows, key=init_sort_key)[:k]]
    for _ in range(iterations):
        labels = [find_nearest_centre(point)[0] for _, point in rows]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(rows, labels) if label == cluster
            ]
            centres[cluster] = [sum(column) // len(members) for column in zip(*members)]
    return [(vec_id, *find_nearest_centre(point)) for vec_id, point in rows], centres


@given(st.integers(0, 2**32), st.integers(1, 9), st.integers(1, 5), st.integers(1, 150))
def test_encoding_is_lossless_and_distances_are_exact(seed, dimensions, block_width, k):
    rng = np.random.default_rng(seed)
    points, centres = (rng.integers(-2, 3, (count, dimensions)) for count in (50, k))
    row = Segment.encode(pa.array(range(50)), points, block_width).to_row()
    segment = Segment.from_row(row.to_struct_array()[0])
    assert (segment.decode() == points).all()
    assert all(
        len(np.unique(entries, axis=0)) == len(entries)
        for entries in segment.dictionaries
    )
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    labels, min_distances = segment.nearest(centres)
    assert (labels == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_embedding_clusters_matches_sql(spark, tables_dir):
    result_df = queries.embedding_clusters(spark, tables_dir)
    dtypes = [dtype for _, dtype in result_df.dtypes]
    assert dtypes == ["bigint", "int", "bigint", "bigint", "bigint", "string"]
    assert_matches_sql(
        result_df.toArrow(), connect_duckdb(tables_dir), VECTOR_CLUSTERS_SQL
    )


def test_handles_ties_empty_clusters_duplicates_and_null_ids(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randrange(-4, 3) for _ in range(3)]) for i in range(60)]
    rows += [
        *((i, [9, 9, -9]) for i in range(60, 120)),
        rows[0],
        (None, [-(10**9), 0, 1]),
    ]
    conflicting_cols_df = make_df(spark, rows, POINTS_SCHEMA).selectExpr(
        "*", "'x' AS cluster", "'y' AS distance"
    )
    result = centroids.cluster_points(conflicting_cols_df, 9, 3)
    members, centres = reference_kmeans(rows, 9, 3)
    assert sorted(map(tuple, result.members.collect()), key=repr) == sorted(
        members, key=repr
    )
    clusters = collect_sorted_tuples(result.clusters)
    assert [row[1] for row in clusters] == centres and (0, 0) in [
        row[2:] for row in clusters
    ]
    assert sum(row[3] for row in clusters) == sum(row[2] for row in members)


def test_handles_partition_spanning_multiple_segments(spark):
    count = 2 * SEGMENT_VECTORS + 5
    points_df = spark.range(0, count, 1, 1).selectExpr(
        "id AS vec_id", "array(id, -id % 7) AS point"
    )
    expected, _ = reference_kmeans([(i, [i, -(i % 7)]) for i in range(count)], 3, 1)
    assert (
        collect_sorted_tuples(centroids.cluster_points(points_df, 3, 1).members)
        == expected
    )


def test_drops_malformed_and_non_finite_vectors(spark):
    vectors = [[0.0, -0.0], [-0.001, 0.999], None, [], [1.0], [1.0] * 3, [1.0, None]]
    vectors += [[1.0, math.nan], [-math.inf, 1.0]]
    df = make_df(spark, list(enumerate(vectors)), "vec_id int, embedding array<float>")
    points_df = centroids.quantize_embeddings(
        df.selectExpr("*", "1 AS point", "2 AS x"), 2, 256
    )
    assert collect_sorted_tuples(points_df) == [(0, [0, 0]), (1, [-1, 255])]
    assert collect_sorted_tuples(
        centroids.cluster_points(points_df, 40, 5).clusters, "size"
    ) == [(1,), (1,)]


def test_handles_empty_input_and_rejects_overflow_and_oversized_models(spark):
    result = centroids.cluster_points(make_df(spark, [], POINTS_SCHEMA), 4, 2)
    assert result.members.count() == result.clusters.count() == 0
    overflow_df = make_df(spark, [(1, [2**40]), (2, [0])], POINTS_SCHEMA)
    with pytest.raises(Exception, match="do not fit 64 bits"):
        centroids.cluster_points(overflow_df, 1, 1)
    with pytest.raises(ValueError, match="centroids must hold"):
        centroids.cluster_points(overflow_df, centroids.MAX_MODEL_VALUES + 1, 1)
