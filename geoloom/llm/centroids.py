"""Exact k-means over embeddings, using integers so results do not depend on partitioning.

Vectors are encoded once, without a shuffle, as described in :mod:`geoloom.llm.subvectors`. As in
Parquet, each bounded-size segment stores its own dictionaries alongside its codes, so decoding
needs no join. Each iteration scans the segments and shuffles one partial sum per task and cluster.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, size

from geoloom.llm.subvectors import SEGMENT_SCHEMA, SEGMENT_VECTORS, Segment
from geoloom.session import limit_arrow_batch_size
from geoloom.storage.scratch import materialize

BLOCK_WIDTH = 2

# Maximum number of values across all centroids (128 MB), since they are broadcast to every task.
MAX_MODEL_VALUES = 1 << 24

_MEMBERS_SCHEMA = "vec_id bigint, cluster int, distance bigint"


class Clustering(NamedTuple):
    """``members (vec_id, cluster, distance)`` and ``clusters (cluster, centroid, size, inertia)``.

    Distances are squared, and a cluster's inertia is their exact decimal sum.
    """

    members: DataFrame
    clusters: DataFrame


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Return ``vec_id`` and a ``point`` with each component quantized to ``floor(scale * x)``.

    Rows are dropped if ``embedding`` is null, has the wrong length, or contains a null or
    non-finite value. Other columns are ignored.
    """
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    valid_embeddings = embeddings.filter(
        f"size(embedding) = {dimensions} AND {is_finite}"
    )
    point_sql = f"transform(embedding, x -> floor({scale} * double(x))) AS point"
    return valid_embeddings.selectExpr("bigint(vec_id) AS vec_id", point_sql)


def cluster_points(
    points: DataFrame,
    k: int,
    max_iterations: int,
    *,
    seed: int = 0,
    block_width: int = BLOCK_WIDTH,
) -> Clustering:
    """Cluster equal-length ``point`` arrays around ``k`` centroids.

    Centroids are initialised to the points with the smallest SHA-256 of ``<seed>:<vec_id>``, in
    that order, with null ids last. Each iteration assigns every point to its nearest centroid,
    breaking ties by lowest cluster index, and updates each centroid to the floor of its points'
    mean. Empty clusters keep their centroid. A final pass then reassigns the points.

    With fewer than ``k`` rows there are as many clusters as rows, and empty input gives empty
    results. Duplicate rows are each counted and returned. If a squared distance could overflow
    64 bits, an error is raised instead of returning an incorrect result.
    """
    spark = points.sparkSession
    limit_arrow_batch_size(spark)
    centroids = _init_centroids(points, k, seed)
    encoded = points.select("vec_id", "point").mapInArrow(
        partial(_encode_segments, block_width), SEGMENT_SCHEMA
    )
    segments = materialize(encoded)
    for _ in range(max_iterations):
        centroids, previous_centroids = (
            _update_centroids(segments, centroids),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break

    assign = partial(_assign_clusters, spark.sparkContext.broadcast(centroids))
    members = materialize(segments.mapInArrow(assign, _MEMBERS_SCHEMA))
    return Clustering(members, _summarise_clusters(members, centroids))


def _init_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    (dimensions,) = points.select(size("point")).first() or (1,)
    if not 0 < k * dimensions <= MAX_MODEL_VALUES:
        raise ValueError(
            f"the centroids must hold between 1 and {MAX_MODEL_VALUES} numbers"
        )
    hash_order = expr(f"sha2(concat('{seed}:', vec_id), 256)").asc_nulls_last()
    initial_points = (
        points.orderBy(hash_order, "point").limit(k).toArrow()["point"].combine_chunks()
    )
    return initial_points.flatten().to_numpy().reshape(-1, dimensions)


def _update_centroids(segments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute the centroids, aggregating partial sums as decimals to avoid overflow."""
    sum_partition = partial(
        _sum_by_cluster, segments.sparkSession.sparkContext.broadcast(centroids)
    )
    total_sql = "sum(CAST(total AS decimal(28, 0)))"
    size_sql = "sum(size)"
    means = (
        segments.mapInArrow(
            sum_partition, "cluster bigint, size bigint, totals array<bigint>"
        )
        .selectExpr("cluster", "size", "posexplode(totals) AS (component, total)")
        .groupBy("cluster", "component")
        .agg(
            expr(
                f"{total_sql} div {size_sql} - int({total_sql} % {size_sql} < 0) AS mean"
            )
        )
        .toArrow()
    )
    updated = centroids.copy()
    updated[means["cluster"].to_numpy(), means["component"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return updated


def _summarise_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroid_table = pa.table(
        {"cluster": np.arange(len(centroids)), "centroid": _to_list_array(centroids)}
    )
    cluster_stats = members.groupBy("cluster").agg(
        count("*").alias("size"),
        expr("sum(CAST(distance AS decimal(28, 0))) AS inertia"),
    )
    return (
        members.sparkSession.createDataFrame(
            centroid_table, "cluster int, centroid array<bigint>"
        )
        .join(cluster_stats, "cluster", "left")
        .selectExpr(
            "cluster",
            "centroid",
            "coalesce(size, 0) size",
            "coalesce(inertia, 0) inertia",
        )
    )


def _encode_segments(
    block_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_segment(rows: pa.RecordBatch) -> pa.RecordBatch:
        points = rows["point"].flatten().to_numpy().reshape(len(rows), -1)
        return Segment.encode(rows["vec_id"], points, block_width).to_row()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= SEGMENT_VECTORS:
            rows = pa.concat_batches(buffer)
            buffer = [rows[SEGMENT_VECTORS:]]
            yield encode_segment(rows[:SEGMENT_VECTORS])
    if any(map(len, buffer)):
        yield encode_segment(pa.concat_batches(buffer))


def _sum_by_cluster(
    centroids: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros_like(centroids.value)
    sizes = np.zeros(len(centroids.value), np.int64)
    for segment in _iter_segments(batches):
        nearest, _ = segment.nearest(centroids.value)
        order = np.argsort(nearest)
        cluster_ids, offsets, counts = np.unique(
            nearest[order], return_index=True, return_counts=True
        )
        totals[cluster_ids] += np.add.reduceat(segment.decode()[order], offsets)
        sizes[cluster_ids] += counts
    cluster_ids = np.flatnonzero(sizes)
    yield pa.record_batch(
        {
            "cluster": cluster_ids,
            "size": sizes[cluster_ids],
            "totals": _to_list_array(totals[cluster_ids]),
        }
    )


def _assign_clusters(
    centroids: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in _iter_segments(batches):
        columns = [segment.vec_ids, *segment.nearest(centroids.value)]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    return (
        Segment.from_row(row) for batch in batches for row in batch.to_struct_array()
    )


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.array(list(rows), pa.list_(pa.int64()))
