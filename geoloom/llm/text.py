"""Utilities for processing batches of text inside Python tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute as pc

from geoloom.llm.arrays import chunk_slices

# Fixed overhead added to each row's text size, so that batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` spans the next ``counts[i]`` of ``ids``."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(words.indices.to_numpy(), counts, words.dictionary)


def hash_texts(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    as_bytes = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return each row's size in bytes, including overhead, for batch sizing."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of ``text``. Texts are never split."""
    pending, pending_bytes = [], 0
    for batch in batches:
        sizes = text_sizes(batch["text"])
        for chunk in chunk_slices(sizes, max(1, target_bytes // 8)):
            pending.append(batch[chunk])
            pending_bytes += sizes[chunk].sum()
            if pending_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
