"""Partition vectors into shards by direction and norm, so that a query can prune most shards.

A vector's *region* is defined by its nearest vantage direction and its norm bucket. Regions are
ordered by descending norm bucket and split into equal-sized shards: small regions share a shard,
and a large region spans several. By the triangle inequality on angles, a region's maximum angle
and norm range bound the inner products of its vectors with a query.
"""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, floor, pmod, xxhash64

from geoloom.functions.expressions import columns, typed_literal
from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.llm.arrays import sizes_to_offsets, ranges
from geoloom.llm.expressions import with_struct_fields
from geoloom.llm.samples import bounded_sample
from geoloom.storage.scratch import materialize

# Vantage directions per shard, their overall limit, and candidate vectors sampled per direction.
VANTAGES_PER_SHARD = 16
MAX_VANTAGES = 1_024
SAMPLE_PER_VANTAGE = 16

# Norms double from bucket to bucket, with this many buckets on each side of the sample median.
_DOUBLINGS = 4

# Region id for vectors whose dimension differs from the most common one.
_OTHER = -1

# Margin that exceeds the floating-point rounding error of an angle.
_TOLERANCE = 1e-6
_ROWS_PER_STEP = 256


class Regions(NamedTuple):
    """The vantage directions, plus the bounds and shard range of each non-empty region."""

    vantages: np.ndarray
    numbers: np.ndarray
    angles: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray

    @property
    def shards(self) -> int:
        """The total number of shards."""
        return int((self.first_shards + self.shard_counts).max(initial=1))

    def nearest_shard(self, queries: pa.Array) -> pa.Array:
        """Return, per query, the first shard of the region with the best estimated inner product."""
        best_regions = [np.zeros(0, int)]
        for start in range(0, len(queries), _ROWS_PER_STEP):
            angles, _, is_comparable = self._angles(
                queries[start : start + _ROWS_PER_STEP]
            )
            estimated_scores = np.where(
                is_comparable, np.cos(angles) * self.shortest, -np.inf
            )
            best_regions.append(estimated_scores.argmax(axis=1))
        return pa.array(self.first_shards[np.concatenate(best_regions)])

    def hopeful_shards(self, queries: pa.Array, min_scores: pa.Array) -> pa.Array:
        """Return, per query, the shards that may hold an inner product of at least ``min_scores``.

        A null minimum disables score-based pruning for that query.
        """
        candidate_shards = []
        thresholds = min_scores.to_numpy(zero_copy_only=False)
        for start in range(0, len(queries), _ROWS_PER_STEP):
            batch = slice(start, start + _ROWS_PER_STEP)
            angles, norms, is_comparable = self._angles(queries[batch])
            cosines = (
                np.cos(np.maximum(0, angles - self.angles - _TOLERANCE)) + _TOLERANCE
            )
            upper_bounds = (
                norms[:, None]
                * cosines
                * np.where(cosines > 0, self.longest, self.shortest)
            )
            is_pruned = (upper_bounds < thresholds[batch, None]) & (
                self.numbers != _OTHER
            )
            for is_candidate in is_comparable & ~is_pruned:
                shards = ranges(
                    self.first_shards[is_candidate], self.shard_counts[is_candidate]
                )
                candidate_shards.append(np.unique(shards))
        return pa.array(candidate_shards, pa.list_(pa.int64()))

    def _angles(self, queries: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query-to-region angles, query norms, and a mask of comparable regions."""
        directions, norms, dims_match = _normalise_embeddings(
            queries, self.vantages.shape[1]
        )
        cosines = (directions @ self.vantages.T)[:, self.numbers % len(self.vantages)]
        return (
            np.arccos(cosines.clip(-1, 1)),
            norms,
            dims_match[:, None] == (self.numbers != _OTHER),
        )


def assign_shards(vectors: DataFrame, rows_per_shard: int) -> tuple[DataFrame, Regions]:
    """Assign a ``shard`` to materialized, finite, non-zero ``vectors (vec_id, embedding)``.

    Only the vantage directions come from a sample. The bounds cover all vectors.
    """
    num_vantages = min(
        MAX_VANTAGES, math.ceil(VANTAGES_PER_SHARD * vectors.count() / rows_per_shard)
    )
    sample = bounded_sample(
        vectors, "vec_id", SAMPLE_PER_VANTAGE * num_vantages, DEFAULT_SEED
    )
    vantages, median_norm = _sample_farthest_points(
        sample.toArrow()["embedding"].combine_chunks(), num_vantages
    )

    def assign_regions(embeddings: pa.Array) -> pa.Array:
        directions, norms, dims_match = _normalise_embeddings(
            embeddings, vantages.shape[1]
        )
        cosines = directions @ vantages.T
        norm_buckets = np.round(np.log2(norms) - np.log2(median_norm)).clip(
            -_DOUBLINGS, _DOUBLINGS
        )
        region_ids = (_DOUBLINGS - norm_buckets.astype(int)) * len(
            vantages
        ) + cosines.argmax(axis=1)
        angles = np.arccos(cosines.max(axis=1).clip(-1, 1))
        fields = {
            "region": np.where(dims_match, region_ids, _OTHER),
            "angle": angles,
            "length": norms,
        }
        return pa.record_batch(fields).to_struct_array()

    region_struct = arrow_udf(
        assign_regions, "region bigint, angle double, length double"
    )("embedding")
    with_regions = materialize(with_struct_fields(vectors, region_struct))
    aggregates = columns("max(angle)", "min(length)", "max(length)", "count(*)")
    summary = (
        with_regions.groupBy("region").agg(*aggregates).toArrow().sort_by("region")
    )
    region_ids, *bounds, sizes = (column.to_numpy() for column in summary.columns)
    starts = sizes_to_offsets(sizes)[:-1]
    first_shards = starts // rows_per_shard
    last_shards = (starts + sizes - 1) // rows_per_shard

    spans = np.zeros((region_ids.max() - _OTHER + 1, 2), int)
    spans[region_ids - _OTHER] = np.column_stack([starts, sizes])
    span = typed_literal(spans.tolist(), "array<array<bigint>>")[
        expr(f"int(region - ({_OTHER}))")
    ]
    shard = floor((span[0] + pmod(xxhash64("vec_id"), span[1])) / rows_per_shard).alias(
        "shard"
    )
    regions = Regions(
        vantages, region_ids, *bounds, first_shards, last_shards - first_shards + 1
    )
    return with_regions.select("vec_id", "embedding", shard), regions


def _sample_farthest_points(sample: pa.Array, count: int) -> tuple[np.ndarray, float]:
    """Return directions selected by farthest-point sampling, and the sample's median norm."""
    ((dimensions, _),) = Counter(pc.list_value_length(sample).to_pylist()).most_common(
        1
    )
    directions, norms, dims_match = _normalise_embeddings(sample, dimensions)
    directions = directions[dims_match]
    max_similarity = np.full(dims_match.sum(), -np.inf)
    selected = []
    for _ in range(min(count, len(directions))):
        selected.append(directions[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, directions @ selected[-1])
    return _order_by_nearest_neighbour(np.array(selected)), np.median(norms[dims_match])


def _order_by_nearest_neighbour(directions: np.ndarray) -> np.ndarray:
    """Order directions by a greedy nearest-neighbour tour, so that nearby regions share shards."""
    cosines, tour = directions @ directions.T, [0]
    while len(tour) < len(directions):
        cosines[:, tour[-1]] = -np.inf
        tour.append(cosines[tour[-1]].argmax())
    return directions[tour]


def _normalise_embeddings(
    embeddings: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unit vectors, norms, and a ``dimensions`` match mask. Mismatches get placeholders."""
    dims_match = pc.list_value_length(embeddings).to_numpy() == dimensions
    points = np.ones((len(embeddings), dimensions))
    points[dims_match] = (
        embeddings.filter(dims_match).flatten().to_numpy().reshape(-1, dimensions)
    )
    scales = np.abs(points).max(axis=1)
    points /= scales[:, None]
    norms = np.linalg.norm(points, axis=1)
    return points / norms[:, None], norms * scales, dims_match
