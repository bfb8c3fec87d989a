"""Find 64-bit fingerprints within a Hamming distance using an inverted index of their bytes.

Fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` byte positions. The index
has one posting list per (position, byte). Matching bytes are counted for each pair from these
lists, and only pairs that reach that minimum are compared bit by bit.

Each posting list holds 1/256 of all fingerprints, so the index is sharded. A *shard* is the
intersection of two posting lists, or three for large inputs. A pair is counted in the shard of its
first matching positions, which must be low enough to leave room for the remaining matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geoloom.llm.arrays import chunk_slices, ranges, union_sets
from geoloom.llm.tasks import group_bounds, rebatch_by_group
from geoloom.operators.joins import broadcast_if_small
from geoloom.operators.ordering import repartition_for_fanout
from geoloom.storage.scratch import materialize

# Approximate maximum number of fingerprints indexed together. Larger shards are split into parts
# of half this size, and each pair of parts forms a tile.
TILE_SIZE = 2_000

_FINGERPRINT_BYTES = 8
_KEY_BITS = 24
_TILE_KEY = ("shard", "low_part", "high_part")
_PAIRS_PER_STEP = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each connected component of distinct ``fingerprint`` values.

    Each tile emits fewer edges than it has fingerprints, so a dense cluster never expands into one
    row per matching pair.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError(f"max_distance must be between 0 and {_FINGERPRINT_BYTES - 2}")
    fits_two_bytes = fingerprints.count() <= 256**2 * (tile_size // 4)
    depth = min(2 if fits_two_bytes else 3, _FINGERPRINT_BYTES - max_distance - 1)
    shard_keys_sql = ", ".join(
        map(_shard_key_expr, combinations(range(max_distance + depth), depth))
    )
    members = fingerprints.selectExpr(
        "fingerprint", f"explode(array({shard_keys_sql})) AS shard"
    )
    tiles = repartition_for_fanout(
        _assign_tiles(members, tile_size), _TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY)
    return tiles.mapInArrow(
        partial(_find_tile_edges, max_distance, depth), "a bigint, b bigint"
    )


def _shard_key_expr(positions: tuple[int, ...]) -> str:
    """Build SQL that packs a bitmask of ``positions`` above the fingerprint bytes they select."""
    byte_exprs = (
        f"shiftleft(shiftright(fingerprint, {8 * position}) & 255, {8 * index})"
        for index, position in enumerate(positions)
    )
    return " | ".join(
        [f"{sum(1 << position for position in positions) << _KEY_BITS}L", *byte_exprs]
    )


def _assign_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    large_shards = members.groupBy("shard").count().filter(f"count > {tile_size}")
    large_shards = materialize(
        large_shards.selectExpr("shard", f"int(ceil(2 * count / {tile_size})) parts")
    )
    other_parts_sql = (
        "nvl2(parts, array_remove(sequence(0, parts - 1), part), array(0))"
    )
    return (
        members.join(
            broadcast_if_small(large_shards, large_shards.count()), "shard", "left"
        )
        .selectExpr("*", "int(pmod(xxhash64(fingerprint), coalesce(parts, 1))) AS part")
        .selectExpr("*", f"explode({other_parts_sql}) AS other")
        .selectExpr(
            "shard",
            "least(part, other) low_part",
            "greatest(part, other) high_part",
            "fingerprint",
        )
    )


def _find_tile_edges(
    max_distance: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE_KEY):
        values = batch["fingerprint"].to_numpy().astype("<i8")
        key_masks = batch["shard"].to_numpy() >> _KEY_BITS
        tile_sizes = np.diff(group_bounds(batch, _TILE_KEY))
        tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
        roots = np.arange(len(batch))
        for a, b, shared_counts in _count_shared_bytes(
            tile_ids, key_masks, _to_byte_matrix(values)
        ):
            is_candidate = depth + shared_counts >= _FINGERPRINT_BYTES - max_distance
            a, b = a[is_candidate], b[is_candidate]
            is_match = _verify_pairs(values[a] ^ values[b], key_masks[a], max_distance)
            roots = union_sets(roots, a[is_match], b[is_match])
        yield pa.record_batch({"a": values, "b": values[roots]}).filter(
            values != values[roots]
        )


def _count_shared_bytes(
    tile_ids: np.ndarray, key_masks: np.ndarray, byte_matrix: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of same-tile row pairs with their count of matching bytes after the shard key."""
    rows, positions = np.nonzero(
        key_masks[:, None] >> np.arange(_FINGERPRINT_BYTES) == 0
    )
    posting_keys = (
        tile_ids[rows] * _FINGERPRINT_BYTES + positions
    ) * 256 + byte_matrix[rows, positions]
    order = np.argsort(posting_keys, kind="stable")
    postings = rows[order]
    next_offsets = np.argsort(order) + 1
    pair_counts = (
        np.searchsorted(posting_keys[order], posting_keys, "right") - next_offsets
    )

    for chunk in chunk_slices(
        np.bincount(rows, pair_counts).astype(np.int64), _PAIRS_PER_STEP
    ):
        entries = slice(*np.searchsorted(rows, [chunk.start, chunk.stop]))
        a = np.repeat(rows[entries], pair_counts[entries])
        b = postings[ranges(next_offsets[entries], pair_counts[entries])]
        pairs, shared_counts = np.unique(a * len(tile_ids) + b, return_counts=True)
        yield *np.divmod(pairs, len(tile_ids)), shared_counts


def _verify_pairs(
    xor_values: np.ndarray, key_masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Check that each pair is within ``max_distance`` and first matches at this shard's positions."""
    xor_bytes = _to_byte_matrix(xor_values)
    match_masks = np.packbits(xor_bytes == 0, bitorder="little").astype(np.int64)
    non_key_masks = match_masks & ~key_masks
    return (np.bitwise_count(xor_bytes).sum(axis=1) <= max_distance) & (
        non_key_masks & -non_key_masks > key_masks
    )


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
