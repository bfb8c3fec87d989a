"""Corpus-wide token id pair counts, stored as a dense vector indexed by a minimal perfect hash.

A ``pair`` packs two ids into one integer, with the first id in the high bits. Each task accumulates
its partial counts into a dense vector, and the vectors are summed in chunks by tree aggregation.
This avoids skew: a pair found in every document costs the same as one found in a single document.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright, spark_partition_id

from geoloom.llm.arrays import chunk_slices
from geoloom.llm.perfect_hash import ABSENT, PerfectHash
from geoloom.storage.scratch import materialize

ID_BITS = 32

# Approximate limit on pairs collected and broadcast at once: 140 MB including their counts.
PAIRS_PER_SLICE = 8_000_000

# Number of vectors summed per aggregation tree node, and number of counts per vector chunk.
FAN_IN = 16
STRETCH = 1 << 17

_VECTORS = "node bigint, start bigint, counts array<bigint>"


class PairCounts(NamedTuple):
    """Pair counts by ``index`` slot. ``is_best`` flags the most frequent pairs of each first id."""

    index: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``counts`` and ``is_best`` for each pair, or zeros if it is not in this slice."""
        slots = self.index.slots(pairs)
        counts = np.zeros(len(pairs), np.int64)
        is_best = np.zeros(len(pairs), bool)
        found = np.flatnonzero(slots != ABSENT)
        counts[found], is_best[found] = (
            self.counts[slots[found]],
            self.is_best[slots[found]],
        )
        return counts, is_best

    def to_table(self) -> pa.Table:
        """Return the counts as an Arrow table ``(a_id, b_id, documents, is_best)``."""
        a_ids, b_ids = np.divmod(self.index.keys, 1 << ID_BITS)
        columns = [a_ids, b_ids, self.counts, self.is_best]
        return pa.table(columns, ["a_id", "b_id", "documents", "is_best"])


def count_pairs(
    partial_counts: DataFrame, pairs_per_slice: int = PAIRS_PER_SLICE
) -> Iterator[PairCounts]:
    """Sum materialized ``partial_counts (pair, count)``, yielding one or more slices of the totals.

    Distinct pairs are counted before any are collected. Pairs with the same first id stay in one
    slice, so a slice can exceed ``pairs_per_slice``, but by less than the second vocabulary's size.
    """
    first_id = shiftright("pair", ID_BITS)
    distinct_pairs = materialize(partial_counts.select("pair").distinct())
    pairs_per_id = (
        distinct_pairs.groupBy(first_id.alias("id")).count().toArrow().sort_by("id")
    )
    ids = pairs_per_id["id"].to_pylist() or [0]
    for id_slice in list(
        chunk_slices(pairs_per_id["count"].to_numpy(), pairs_per_slice)
    ) or [slice(1)]:
        in_slice = f"pair >= {ids[id_slice][0] << ID_BITS} AND pair < {ids[id_slice][-1] + 1 << ID_BITS}"
        index = PerfectHash(
            distinct_pairs.filter(in_slice).toArrow()["pair"].to_numpy()
        )
        counts = _aggregate_count_vector(partial_counts.filter(in_slice), index)
        max_counts = np.zeros(ids[id_slice][-1] + 1, np.int64)
        np.maximum.at(max_counts, index.keys >> ID_BITS, counts)
        yield PairCounts(index, counts, counts == max_counts[index.keys >> ID_BITS])


def _aggregate_count_vector(
    partial_counts: DataFrame, index: PerfectHash
) -> np.ndarray:
    broadcast_index = partial_counts.sparkSession.sparkContext.broadcast(index)
    vectors = partial_counts.mapInArrow(
        partial(_to_dense_counts, broadcast_index), "start bigint, counts array<bigint>"
    )
    vectors = vectors.withColumn("node", spark_partition_id())
    num_nodes = partial_counts.rdd.getNumPartitions()
    while num_nodes > 1:
        parents = vectors.withColumn("node", expr(f"node div {FAN_IN}")).groupBy(
            "node", "start"
        )
        vectors = parents.applyInArrow(_sum_child_counts, _VECTORS)
        num_nodes = -(-num_nodes // FAN_IN)
    root = vectors.toArrow().sort_by("start")
    broadcast_index.unpersist()
    return root["counts"].combine_chunks().flatten().to_numpy()


def _to_dense_counts(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(index.value), np.int64)
    for batch in batches:
        slots = index.value.slots(batch["pair"].to_numpy())
        if (slots == ABSENT).any():
            raise KeyError("the tallies have changed since their pairs were listed")
        np.add.at(counts, slots, batch["count"].to_numpy())
    for start in range(0, len(counts), STRETCH):
        yield pa.record_batch(
            {"start": [start], "counts": [counts[start : start + STRETCH]]}
        )


def _sum_child_counts(children: pa.Table) -> pa.Table:
    stacked = (
        children["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(children), -1)
    )
    return children.select(["node", "start"])[:1].append_column(
        "counts", [[stacked.sum(axis=0)]]
    )
