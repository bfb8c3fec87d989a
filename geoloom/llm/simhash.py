"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits.

See Charikar, "Similarity estimation techniques from rounding algorithms", 2002. Texts are read once
and never shuffled. Fingerprints are deduplicated before :mod:`geoloom.llm.byte_index` links them.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from geoloom.llm.arrays import sizes_to_offsets, ranges
from geoloom.llm.byte_index import find_spanning_edges
from geoloom.llm.groups import salted_left_join, with_group_extreme
from geoloom.llm.tasks import map_text_batches
from geoloom.llm.text import split_words
from geoloom.operators.components import connected_components
from geoloom.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_STEP = 1 << 18
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def with_fingerprint(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of the full ``text``.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's shingles, counting
    duplicates, so a tie gives 0. ASCII letters are lowercased. A text shorter than one shingle is
    treated as a single shingle. Null texts and texts without words get a fingerprint of zero.
    """
    kernel = partial(_compute_fingerprints, shingle_words)
    return documents.withColumn(
        "fingerprint", map_text_batches(documents, kernel, "bigint", "text")
    )


def fingerprint_components(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, ignoring other columns.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``, with no
    false negatives. ``component_id`` is the minimum id in the row's connected component. Texts
    without words are linked like any others, and duplicate rows are preserved. A row with a null id
    still connects its neighbours, but only gets a ``component_id`` if one of them has an id.
    """
    fingerprints = with_fingerprint(documents.select("doc_id", "text"), shingle_words)
    fingerprints = materialize(fingerprints.drop("text"))
    edges = find_spanning_edges(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    edges = materialize(edges.selectExpr("0 AS graph", "a", "b"))
    nodes = edges.selectExpr("graph", "explode(array(a, b)) AS node").distinct()
    components = connected_components(nodes, edges)
    labels = components.selectExpr("node AS fingerprint", "component_id AS label")

    labelled = salted_left_join(fingerprints, labels, "fingerprint", "doc_id")
    labelled = materialize(
        labelled.withColumn("label", coalesce("label", "fingerprint"))
    )
    grouped = with_group_extreme(
        labelled, "label", "doc_id", F.min, col("doc_id"), "smallest"
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", "coalesce(smallest, doc_id) AS component_id"
    )


def _compute_fingerprints(width: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary())
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = ranges(sizes_to_offsets(words.counts)[:-1], shingle_counts)
    widths = np.minimum(words.counts, width)

    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(text_indices), _SHINGLES_PER_STEP):
        chunk = slice(offset, offset + _SHINGLES_PER_STEP)
        sizes = widths[text_indices[chunk]]
        tokens = vocabulary.take(words.ids[ranges(starts[chunk], sizes)])
        hashes = _hash_shingles(
            pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), tokens)
        )
        # A histogram of byte values takes one eighth of the work of counting each bit.
        for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                text_indices[chunk] * 256 + values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_idx] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    majority = 2 * bit_counts > shingle_counts[:, None, None]
    return pa.array(np.packbits(majority).view(np.int64))


def _hash_shingles(shingles: pa.LargeListArray) -> np.ndarray:
    joined = pc.binary_join(shingles, pa.scalar(b" ", pa.large_binary()))
    hashes = map(
        xxhash.xxh64_intdigest, joined.to_numpy(zero_copy_only=False), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(shingles))
