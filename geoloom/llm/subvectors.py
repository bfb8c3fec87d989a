"""Dictionary encoding of integer vectors, with exact distances computed from the codes.

The dimensions are split into blocks. Each block has a dictionary of its distinct subvectors, and a
vector is stored as one code per block. The encoding is lossless: a squared distance is the sum of
the per-block squared distances, which are computed once per dictionary entry.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from geoloom.llm.text import from_bytes, to_bytes

# Maximum number of vectors that share dictionaries, so that every code fits in a smallint.
SEGMENT_VECTORS = 1 << 15

SEGMENT_SCHEMA = "vec_ids array<bigint>, dictionaries array<array<bigint>>, codes array<array<smallint>>"

_CENTROIDS_PER_STEP = 64


class Segment(NamedTuple):
    """Encoded vectors. Vector ``i`` concatenates each ``dictionaries[block][codes[block][i]]``."""

    vec_ids: pa.Array
    dictionaries: list[np.ndarray]
    codes: list[np.ndarray]

    @classmethod
    def encode(cls, vec_ids: pa.Array, points: np.ndarray, block_width: int) -> Self:
        """Encode 1 to ``SEGMENT_VECTORS`` points. The last block holds the remaining dimensions."""
        dictionaries, codes = [], []
        for start in range(0, points.shape[1], block_width):
            block = np.ascontiguousarray(
                points[:, start : start + block_width], np.int64
            )
            offsets = np.arange(len(block) + 1) * block[0].nbytes
            encoded = from_bytes(block.reshape(-1), offsets).dictionary_encode()
            entries, _ = to_bytes(encoded.dictionary)
            dictionaries.append(entries.view(np.int64).reshape(-1, block.shape[1]))
            codes.append(encoded.indices.cast(pa.int16()).to_numpy())
        return cls(vec_ids, dictionaries, codes)

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> Self:
        """Deserialise a segment from a ``SEGMENT_SCHEMA`` row."""
        codes = [block.values.to_numpy() for block in row["codes"]]
        dictionaries = [
            block.values.to_numpy().reshape(int(block_codes.max()) + 1, -1)
            for block, block_codes in zip(row["dictionaries"], codes)
        ]
        return cls(row["vec_ids"].values, dictionaries, codes)

    def to_row(self) -> pa.RecordBatch:
        """Serialise the segment as a single ``SEGMENT_SCHEMA`` row."""
        flattened = [dictionary.reshape(-1) for dictionary in self.dictionaries]
        arrays = (self.vec_ids, pa.array(flattened), pa.array(self.codes))
        columns = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
        ]
        return pa.record_batch(columns, self._fields)

    def decode(self) -> np.ndarray:
        """Reconstruct the original points exactly."""
        return np.hstack(
            [entries[codes] for entries, codes in zip(self.dictionaries, self.codes)]
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties) and squared distance."""
        self._check_range(centroids)
        nearest = np.zeros(len(self.vec_ids), np.int32)
        min_distances = np.full(len(self.vec_ids), np.iinfo(np.int64).max)
        for start in range(0, len(centroids), _CENTROIDS_PER_STEP):
            distances = self._distances(centroids[start : start + _CENTROIDS_PER_STEP])
            chunk_min = distances.min(axis=1)
            np.copyto(
                nearest,
                start + distances.argmin(axis=1),
                where=chunk_min < min_distances,
            )
            min_distances = np.minimum(min_distances, chunk_min)
        return nearest, min_distances

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        total = np.zeros((len(self.vec_ids), len(centroids)), np.int64)
        components = iter(centroids.T)
        for entries, codes in zip(self.dictionaries, self.codes):
            block_distances = sum(
                (column[:, None] - next(components)) ** 2 for column in entries.T
            )
            total += block_distances.take(codes, axis=0)
        return total

    def _check_range(self, centroids: np.ndarray) -> None:
        """Raise if squared distances could overflow int64.

        Distances are limited by the bounding box diagonal of the points, centroids and origin.
        """
        mins = np.concatenate(
            [entries.min(axis=0, initial=0) for entries in self.dictionaries]
        )
        maxs = np.concatenate(
            [entries.max(axis=0, initial=0) for entries in self.dictionaries]
        )
        extents = np.ptp(np.vstack([mins, maxs, centroids]).astype(float), axis=0)
        if extents @ extents >= 2.0**63:
            raise OverflowError(
                "squared distances do not fit 64 bits: use a smaller scale"
            )
