"""Compare the texts in LSH band buckets inside tasks, without materializing pairs as rows.

Each bucket is split into parts of bounded size, and a tile holds one or two parts. Input must be
sorted by ``TILE_KEY`` and then ``part``. Each pair is compared in only one tile: that of its dense
cluster, if any, or else of its first matching band. Pairs within a ``clique`` are handled
elsewhere.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from geoloom.llm import minhash
from geoloom.llm.arrays import chunk_slices, ranges, mix64, union_sets
from geoloom.llm.minhash import SimilarityConfig
from geoloom.llm.tasks import group_bounds, rebatch_by_group
from geoloom.llm.text import to_bytes

TILE_KEY = ("bucket", "band", "low_part", "high_part")

_PAIRS_PER_STEP = 1 << 17
_WORDS_PER_STEP = 1 << 20


def keep_hopeful(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep rows with a candidate pair in their tile after pruning. Only these need their text."""
    for rows in rebatch_by_group(batches, TILE_KEY):
        is_candidate = np.zeros(len(rows), bool)
        for a, b in _iter_candidate_pairs(rows, similarity):
            is_candidate[a] = is_candidate[b] = True
        yield rows.filter(is_candidate)


def verify(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact Jaccard similarity. Per tile, yield each matched ``doc_id`` with
    ``n_links`` (matches weighted by their ``copies``) and ``root`` (its component's minimum id).
    """
    for rows in rebatch_by_group(batches, TILE_KEY):
        doc_ids = rows["doc_id"].to_numpy()
        copies = rows["copies"].to_numpy()
        shingle_sets = _ShingleSets(rows, similarity.shingle_words)
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for a, b in _iter_candidate_pairs(rows, similarity):
            is_match = shingle_sets.jaccard(a, b) >= similarity.threshold
            a, b = a[is_match], b[is_match]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            roots = union_sets(roots, a, b)
        min_ids = doc_ids.copy()
        np.minimum.at(min_ids, roots, doc_ids)
        result = pa.record_batch(
            {"doc_id": doc_ids, "root": min_ids[roots], "n_links": link_counts}
        )
        yield result.filter(link_counts > 0)


class _ShingleSets:
    """Computes exact set and intersection sizes using a bit matrix of a tile's shared shingles."""

    def __init__(self, rows: pa.RecordBatch, shingle_words: int):
        self._sets = minhash.build_shingle_sets(rows["text"], shingle_words)
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._tile_bounds = group_bounds(rows, TILE_KEY)
        self._tile, self._bits = None, None

    def jaccard(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of pairs within tiles. ``a`` must be sorted ascending."""
        intersection_sizes = np.zeros(len(a), np.int64)
        pair_bounds = np.searchsorted(a, self._tile_bounds)
        for tile in np.flatnonzero(np.diff(pair_bounds)):
            bits = self._bit_matrix(tile)
            tile_start = self._tile_bounds[tile]
            step = max(1, _WORDS_PER_STEP // bits.shape[1])
            for start in range(pair_bounds[tile], pair_bounds[tile + 1], step):
                chunk = slice(start, min(start + step, pair_bounds[tile + 1]))
                intersection = bits[a[chunk] - tile_start] & bits[b[chunk] - tile_start]
                intersection_sizes[chunk] = np.bitwise_count(intersection).sum(axis=1)
        return intersection_sizes / (
            self._sizes[a] + self._sizes[b] - intersection_sizes
        )

    def _bit_matrix(self, tile: int) -> np.ndarray:
        if tile != self._tile:
            tile_slice = slice(*self._tile_bounds[tile : tile + 2])
            sizes = self._sizes[tile_slice]
            hashes = np.concatenate(self._sets[tile_slice])
            _, shingle_ids, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            is_shared = (counts > 1)[shingle_ids]
            text_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
            word_indices, bit_offsets = np.divmod(
                np.cumsum(counts > 1)[shingle_ids[is_shared]], 64
            )
            self._tile, self._bits = tile, np.zeros(
                (len(sizes), word_indices.max(initial=0) + 1), "u8"
            )
            np.add.at(
                self._bits,
                (text_indices, word_indices),
                np.uint64(1) << bit_offsets.astype(np.uint64),
            )
        return self._bits


def _iter_candidate_pairs(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of the row index pairs that are assigned to each tile and pass pruning."""
    signatures = (
        to_bytes(rows["signature"])[0]
        .view(minhash.SIGNATURE_DTYPE)
        .reshape(len(rows), -1)
    )
    band_keys = np.zeros((similarity.bands, len(rows)), np.uint64)
    for offset in range(similarity.band_size):
        band_keys = mix64(band_keys + signatures[:, offset :: similarity.band_size].T)
    bands = rows["band"].to_numpy()
    cliques = rows["clique"].to_numpy()
    stages = similarity.stages()

    # Pair each row with all later rows (one-part tile) or all rows of the later part (two-part).
    row_indices = np.arange(len(rows))
    tile_bounds = group_bounds(rows, TILE_KEY)
    part_bounds = group_bounds(rows, [*TILE_KEY, "part"])
    is_single_part = rows["low_part"].to_numpy() == rows["high_part"].to_numpy()
    starts = np.where(
        is_single_part,
        row_indices + 1,
        np.repeat(part_bounds[1:], np.diff(part_bounds)),
    )
    pair_counts = np.repeat(tile_bounds[1:], np.diff(tile_bounds)) - starts
    for chunk in chunk_slices(pair_counts, _PAIRS_PER_STEP):
        a = np.repeat(row_indices[chunk], pair_counts[chunk])
        b = ranges(starts[chunk], pair_counts[chunk])
        is_cross_clique = cliques[a] != cliques[b]
        a, b = a[is_cross_clique], b[is_cross_clique]
        for band, keys in enumerate(band_keys[: bands[chunk].max()]):
            keep_indices = np.flatnonzero((keys[a] != keys[b]) | (bands[a] <= band))
            a, b = a[keep_indices], b[keep_indices]
        yield minhash.prune_candidate_pairs(signatures, a, b, stages)
