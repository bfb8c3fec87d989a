"""Sum counts by 64-bit key across the corpus and return totals to the requesting document blocks.

Each block sends its distinct keys once, with their local counts. The key space is partitioned into
equal ranges, each handled by a reducer (the ``hub`` column). One shuffle row holds all of a
sender's data for one reducer, at about seven bytes per key. Even a hot key therefore adds only one
entry per sender to its reducer.

With many reducers, each row would hold very few keys. Tree aggregation avoids this: at each level,
a reducer merges the requests from a group of senders and splits their key range further. Responses
follow the same path in reverse.

Blocks and reducers have consecutive ids and are assigned to tasks round-robin. The rows are few
and large, so hash partitioning would cause skew, leaving some tasks idle and others overloaded.
"""

import math
from collections.abc import Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geoloom.llm.arrays import (
    sizes_to_offsets,
    argsort_with_run_starts,
    approximate_argsort,
)

REQUEST_SCHEMA = "sender int, hub int, key_steps binary, counts binary"
_RESPONSE_SCHEMA = "sender int, hub int, sums binary"


class AggregationLevel(NamedTuple):
    """A tree level. Reducer ``group * ranges + range`` handles one sender group and key range."""

    groups: int
    ranges: int


class KeyTotals(NamedTuple):
    """Global total per key, with a flag set for exactly one sender whose count is nonzero."""

    totals: np.ndarray
    is_first: np.ndarray


def plan_levels(min_reducers: int, fan_out: int) -> list[AggregationLevel]:
    """Plan the shallowest tree within ``fan_out`` that has at least ``min_reducers`` per level."""
    depth = next(depth for depth in count(1) if fan_out**depth >= min_reducers)
    branching = min(fan_out, math.ceil(min_reducers ** (1 / depth)))
    return [
        AggregationLevel(branching ** (depth - level), branching**level)
        for level in range(1, depth + 1)
    ]


def pack(numbers: np.ndarray) -> bytes:
    """Encode non-negative integers as a byte-width header followed by compressed byte planes."""
    values = np.ascontiguousarray(numbers, "<u8")
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T[:width])
    return bytes([width]) + zstandard.compress(planes.ravel(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        value_bytes[:, byte_idx] = plane
    return value_bytes.view("<u8").ravel()


def build_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, level: AggregationLevel
) -> pa.RecordBatch:
    """Build the rows that submit a block's ``counts`` and request the totals for its ``keys``."""
    order = approximate_argsort(keys)
    return _build_sorted_requests(block_id, block_id, keys[order], counts[order], level)


def aggregate_requests(
    offers: DataFrame,
    levels: Sequence[AggregationLevel],
    output_col: str,
    num_partitions: int,
) -> DataFrame:
    """Return one row per ``block`` that sent requests, with its responses in ``output_col``."""
    sorted_sums = expr("sort_array(collect_list(struct(hub, sums))).sums").alias(
        output_col
    )
    responses = _compute_responses(offers, levels, num_partitions).withColumnRenamed(
        "sender", "block"
    )
    return (
        responses.repartitionById(num_partitions, "block")
        .groupBy("block")
        .agg(sorted_sums)
    )


def match_responses(keys: np.ndarray, answers: list[bytes] | None) -> KeyTotals:
    """Decode a block's responses and align them with the ``keys`` it requested."""
    sums = np.empty(len(keys), np.int64)
    if len(keys):
        sums[approximate_argsort(keys)] = np.concatenate(
            [unpack(response) for response in answers]
        )
    return KeyTotals(sums >> 1, (sums & 1).astype(bool))


class _Reducer:
    """Merges one reducer's requests into distinct ``keys`` and their summed ``counts``."""

    def __init__(self, offers: pa.Table):
        self._offers = offers.sort_by("sender")
        keys = [
            np.cumsum(unpack(deltas))
            for deltas in self._offers["key_steps"].to_pylist()
        ]
        self._bounds = sizes_to_offsets([len(sender_keys) for sender_keys in keys])
        keys = np.concatenate(keys)
        self._order, starts = argsort_with_run_starts(keys - keys.min())
        counts = np.concatenate([*map(unpack, self._offers["counts"].to_pylist())])[
            self._order
        ]

        self.keys = keys[self._order[starts]]
        self.counts = np.add.reduceat(counts, starts)
        self._repeats = np.diff(starts, append=len(keys))
        # Index of each key's first entry with a nonzero count, or a sentinel one past the end.
        self._firsts = np.minimum.reduceat(
            np.where(counts > 0, self._order, len(keys)), starts
        )

    def answer(self, sums: np.ndarray) -> pa.Table:
        """Return the ``sums`` for each sender's keys. Only one sender gets a key's low flag bit."""
        entries = np.zeros(len(self._order) + 1, np.uint64)
        entries[self._order] = np.repeat(sums >> 1 << 1, self._repeats)
        entries[self._firsts] |= sums & 1
        responses = [
            pack(entries[start:stop]) for start, stop in pairwise(self._bounds)
        ]
        return self._offers.select(["sender", "hub"]).append_column("sums", [responses])


def _build_sorted_requests(
    sender: int,
    group: int,
    keys: np.ndarray,
    counts: np.ndarray,
    level: AggregationLevel,
) -> pa.RecordBatch:
    range_ids = ((keys >> 32) * level.ranges >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    parts = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    deltas = (np.diff(keys[part], prepend=np.uint64(0)) for part in parts)
    return pa.record_batch(
        {
            "sender": np.full(len(parts), sender, np.int32),
            "hub": pa.array(
                group % level.groups * level.ranges + range_ids[starts], pa.int32()
            ),
            "key_steps": pa.array(map(pack, deltas), pa.binary()),
            "counts": pa.array([pack(counts[part]) for part in parts], pa.binary()),
        }
    )


def _compute_responses(
    offers: DataFrame, levels: Sequence[AggregationLevel], num_partitions: int
) -> DataFrame:
    by_reducer = offers.repartitionById(num_partitions, "hub").groupBy("hub")
    if len(levels) == 1:
        return by_reducer.applyInArrow(_reduce_at_root, _RESPONSE_SCHEMA)
    forwarded = by_reducer.applyInArrow(
        lambda requests: _forward_requests(*levels[:2], requests), REQUEST_SCHEMA
    )
    parent_responses = _compute_responses(
        forwarded, levels[1:], num_partitions
    ).repartitionById(num_partitions, "sender")
    return by_reducer.cogroup(parent_responses.groupBy("sender")).applyInArrow(
        _propagate_responses, _RESPONSE_SCHEMA
    )


def _reduce_at_root(offers: pa.Table) -> pa.Table:
    reducer = _Reducer(offers)
    return reducer.answer(reducer.counts << 1 | 1)


def _forward_requests(
    level: AggregationLevel, parent_level: AggregationLevel, offers: pa.Table
) -> pa.Table:
    reducer = _Reducer(offers)
    reducer_id = offers["hub"][0].as_py()
    return pa.table(
        _build_sorted_requests(
            reducer_id,
            reducer_id // level.ranges,
            reducer.keys,
            reducer.counts,
            parent_level,
        )
    )


def _propagate_responses(offers: pa.Table, answers: pa.Table) -> pa.Table:
    sums = map(unpack, answers.sort_by("hub")["sums"].to_pylist())
    return _Reducer(offers).answer(np.concatenate([*sums]))
