"""Sparse term features for texts: lowercased words, word prefixes and runs of punctuation."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc

from geoloom.llm.arrays import mix64
from geoloom.llm.logistic import SparseMatrix
from geoloom.llm.text import hash_texts, from_bytes, to_bytes

# Byte lengths of the word prefixes used to approximate stemming.
_PREFIX_LENGTHS = np.arange(4, 9)

_SPACE, _LETTER, _MARK = range(3)
_BYTE_KINDS = np.array(
    [
        _SPACE if b <= 32 else _LETTER if b > 127 or chr(b).isalnum() else _MARK
        for b in range(256)
    ],
    np.uint8,
)


class TermStream:
    """The concatenated tokens of a batch of texts, where text ``i`` has ``lengths[i]`` tokens.

    ``terms`` is the vocabulary as 64-bit hashes. It defaults to all terms found in the texts.
    """

    def __init__(self, texts: pa.Array, terms: np.ndarray | None = None):
        tokens, self.lengths = _tokenise(texts)
        keys, is_valid = _compute_term_keys(
            pc.utf8_lower(tokens.dictionary.cast(pa.large_string()))
        )
        self.terms = pd.unique(keys[is_valid]) if terms is None else terms
        columns = np.full(keys.shape, -1, np.int32)
        columns[is_valid] = pd.Index(self.terms).get_indexer(keys[is_valid])

        token_ids = tokens.indices.to_numpy()
        self._is_useful = (columns >= 0).any(axis=1)[token_ids]
        self._columns = columns[token_ids[self._is_useful]]

    def matrix(self, lengths: np.ndarray | None = None) -> SparseMatrix:
        """Return square-rooted relative term frequencies per text, or per span of ``lengths``.

        Relative frequencies normalise for length, and the square root keeps a single repeated
        word from dominating.
        """
        lengths = self.lengths if lengths is None else lengths
        token_rows = np.repeat(np.arange(len(lengths)), lengths)[self._is_useful]
        width = max(1, len(self.terms))
        occurrences = (token_rows[:, None] * width + self._columns)[self._columns >= 0]
        flat_indices, counts = np.unique(occurrences, return_counts=True)
        rows, columns = np.divmod(flat_indices, width)
        shape = (len(lengths), len(self.terms))
        return SparseMatrix(rows, columns, np.sqrt(counts / lengths[rows]), shape)


def _tokenise(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the alphanumeric and punctuation tokens, and the token count of each text."""
    data, offsets = to_bytes(texts)
    byte_kinds = _BYTE_KINDS[data]
    # UTF-8 lead bytes and sequence lengths of non-ASCII punctuation and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        byte_kinds[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            _MARK
        )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_kinds[boundaries[:-1]] != _SPACE
    counts = np.diff(np.searchsorted(boundaries[:-1][is_token], offsets))
    return from_bytes(data, boundaries).filter(is_token).dictionary_encode(), counts


def _compute_term_keys(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return prefix and full-token hashes, and a mask excluding prefixes longer than the token."""
    data, offsets = to_bytes(tokens)
    leading_bytes = np.pad(data, (0, 8))[offsets[:-1, None] + np.arange(8)].view("<u8")
    prefix_hashes = mix64(leading_bytes << (64 - 8 * _PREFIX_LENGTHS).astype(np.uint64))
    keys = np.column_stack([prefix_hashes, hash_texts(tokens)]).view(np.int64)
    return keys, np.diff(offsets)[:, None] >= [*_PREFIX_LENGTHS, 0]
