"""Byte-offset token alignment between a byte-level tokenizer (A) and a SentencePiece model (B)."""

import json
import re
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from sentencepiece import SentencePieceProcessor

from geoloom.llm.arrays import sizes_to_offsets, row_sums
from geoloom.llm.pair_counts import ID_BITS
from geoloom.llm.text import from_bytes, to_bytes
from geoloom.llm.token_encoder import TokenEncoder, find_word_ends
from geoloom.llm.word_memo import WordCache

_SPACE_MARK = "▁"


class Alignments(NamedTuple):
    """Token alignments for a batch of texts.

    ``stretches`` holds the distinct aligned segments, and ``parts[i]`` lists the indices of the
    segments that make up text ``i``.
    """

    stretches: pa.StructArray
    parts: pa.LargeListArray

    def totals(self, name: str) -> np.ndarray:
        """Sum ``n_a``, ``n_b``, ``n_groups`` or ``n_links`` over the segments of each text."""
        values = self.stretches.field(name).take(self.parts.values)
        return row_sums(values.to_numpy(), self.parts.offsets.to_numpy())

    def groups(self) -> pa.Array:
        """Format each text's ids as ``a1,a2|b1;a3|b2,b3``, split at shared token boundaries."""
        segment_groups = self.stretches.field("groups").take(self.parts.values)
        return _joined(segment_groups, self.parts.offsets, ";")

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct id pairs and the pair index of every link, in text order."""
        link_lists = self.stretches.field("links")
        pairs = link_lists.values.dictionary_encode()
        pair_indices = pa.LargeListArray.from_arrays(link_lists.offsets, pairs.indices)
        return (
            pairs.dictionary.to_numpy(),
            pair_indices.take(self.parts.values).values.to_numpy(),
        )


class TokenAligner:
    """Aligns the tokens of A and B. A's input gets a leading space to match the one B adds itself.

    If neither tokenizer has a token that crosses a word boundary, texts are split into segments at
    those boundaries and each distinct segment is aligned once. Otherwise each text is one segment.
    """

    def __init__(self, byte_level_json: str, sentencepiece_model: bytes):
        definition = json.loads(byte_level_json) | {"added_tokens": []}
        self._a = TokenEncoder(json.dumps(definition))
        self._b = SentencePieceProcessor(model_proto=sentencepiece_model)
        self._a_bytes = _decode_byte_level_vocabulary(definition["model"]["vocab"])
        self._b_bytes = _piece_bytes(self._b)
        spans_words = any(map(re.compile(rb"[^ ] ").search, self._b_bytes.to_pylist()))
        self._by_word = self._a.by_word and not spans_words
        self._memo = WordCache(self._align_stretches)

    def align(self, texts: pa.Array) -> Alignments:
        """Align a batch of texts.

        A text has no segments if it is null, empty, or does not round-trip through both tokenizers.
        """
        data, offsets = to_bytes(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
        offsets = offsets + sizes_to_offsets(is_non_empty)

        is_boundary = (
            find_word_ends(data) & np.append(data == ord(" "), False) & self._by_word
        )
        # B encodes a segment without its leading space, so a lone space would produce no tokens.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        distinct = from_bytes(data, boundaries).dictionary_encode()
        segments = self._memo.look_up(distinct.dictionary.cast(pa.large_string()))

        segment_indices = distinct.indices.to_numpy()
        offsets = np.searchsorted(boundaries, offsets)
        is_unaligned = segments.field("n_a").to_numpy() == 0
        is_fully_aligned = row_sums(is_unaligned[segment_indices], offsets) == 0
        return Alignments(
            segments, _to_masked_lists(is_fully_aligned, segment_indices, offsets)
        )

    def _align_stretches(self, segments: pa.Array) -> pa.StructArray:
        pieces = self._b.encode(
            pc.utf8_slice_codeunits(segments, 1).to_pylist(), num_threads=1
        )
        a = self._a.encode(segments)
        b = np.fromiter(chain.from_iterable(pieces), np.uint32), sizes_to_offsets(
            list(map(len, pieces))
        )
        is_lossless = _decodes_to_text(self._a_bytes, *a, segments) & _decodes_to_text(
            self._b_bytes, *b, segments
        )
        a = _to_masked_lists(is_lossless, *a)
        b = _to_masked_lists(is_lossless, *b)

        a_boundaries = sizes_to_offsets(
            pc.binary_length(self._a_bytes).take(a.values).to_numpy()
        )
        b_boundaries = sizes_to_offsets(
            pc.binary_length(self._b_bytes).take(b.values).to_numpy()
        )
        segment_boundaries = a_boundaries[a.offsets.to_numpy()]
        boundary_counts = np.bincount(np.concatenate([a_boundaries, b_boundaries]))
        # Each span between consecutive boundaries is one link: one A token overlapping one B token.
        link_boundaries = np.flatnonzero(boundary_counts)
        group_boundaries = np.flatnonzero(boundary_counts == 2)

        def get_link_ids(ids: pa.Array, boundaries: np.ndarray) -> np.ndarray:
            return ids.to_numpy().astype(np.int64)[
                np.searchsorted(boundaries, link_boundaries[1:]) - 1
            ]

        def format_groups(ids: pa.Array, boundaries: np.ndarray) -> pa.Array:
            return _joined(
                ids.cast(pa.large_string()),
                np.searchsorted(boundaries, group_boundaries),
                ",",
            )

        links = get_link_ids(a.values, a_boundaries) << ID_BITS | get_link_ids(
            b.values, b_boundaries
        )
        tokenizer_groups = format_groups(a.values, a_boundaries), format_groups(
            b.values, b_boundaries
        )
        groups = pc.binary_join_element_wise(
            *tokenizer_groups, pa.scalar("|", pa.large_string())
        )
        link_offsets = np.searchsorted(link_boundaries, segment_boundaries)
        group_offsets = np.searchsorted(group_boundaries, segment_boundaries)
        fields = {
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": np.diff(group_offsets),
            "n_links": np.diff(link_offsets),
        }
        fields = {name: pa.array(sizes, pa.uint32()) for name, sizes in fields.items()}
        fields["links"] = pa.LargeListArray.from_arrays(link_offsets, links)
        fields["groups"] = _joined(groups, group_offsets, ";")
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _joined(
    values: pa.Array, offsets: np.ndarray | pa.Array, separator: str
) -> pa.Array:
    rows = pa.LargeListArray.from_arrays(offsets, values)
    return pc.binary_join(rows, pa.scalar(separator, values.type))


def _decodes_to_text(
    token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Check whether each row of ids decodes to the exact bytes of its text."""
    matches = pc.equal(
        _joined(token_bytes.take(ids), offsets, ""), texts.cast(pa.large_binary())
    )
    return matches.to_numpy(zero_copy_only=False)


def _to_masked_lists(
    keep_mask: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> pa.LargeListArray:
    """Build a list array, with an empty list for each row where ``keep_mask`` is false."""
    sizes = np.diff(offsets)
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(sizes * keep_mask), values[keep_mask.repeat(sizes)]
    )


def _decode_byte_level_vocabulary(vocabulary: dict[str, int]) -> pa.Array:
    """Return the raw bytes of each token, indexed by token id.

    Byte-level vocabularies represent printable non-space bytes as themselves and map the rest to
    consecutive code points starting at U+0100.
    """
    substitute_code_points = count(0x100)
    code_point_to_byte = {}
    for byte in range(256):
        is_visible = chr(byte).isprintable() and byte != ord(" ")
        code_point_to_byte[byte if is_visible else next(substitute_code_points)] = byte
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(code_point_to_byte).encode(
            "latin-1", "replace"
        )
    return pa.array(token_bytes, pa.large_binary())


def _piece_bytes(model: SentencePieceProcessor) -> pa.Array:
    pieces = model.id_to_piece(list(range(len(model))))
    token_bytes = (
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for piece_id, piece in enumerate(pieces)
    )
    return pa.array(token_bytes, pa.large_binary())
