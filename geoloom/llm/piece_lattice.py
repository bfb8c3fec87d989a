"""Subword segmentation sampling for SentencePiece models (Kudo, 2018).

The lattice has a node at every byte boundary and an edge for every piece that matches the bytes
between two nodes. The forward pass sums the weights of all paths to each node. The backward pass
then samples one edge at a time, so each full path is drawn in exact proportion to its weight.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from sentencepiece import SentencePieceProcessor

from geoloom.llm.arrays import sizes_to_offsets, ranges, mix64
from geoloom.llm.text import from_bytes, to_bytes

_NONE = -1
# Vectorise across spans while at least this many remain. For fewer, a plain loop is faster.
_MIN_VECTORISED_SIZE = 16


class PieceLattice:
    """Segmentation lattice for a byte-fallback model, weighting pieces by ``probability ** alpha``.

    Text is not normalised. Out-of-vocabulary characters and a literal U+2581 (the SentencePiece
    space marker) are encoded as byte pieces, so decoding always restores the text.
    """

    def __init__(self, model: bytes, alpha: float):
        processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        if not all(map(processor.is_byte, self._byte_ids.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        piece_bytes = [
            _piece_to_bytes(processor, piece) for piece in range(processor.vocab_size())
        ]
        ids = {
            text: i
            for i, text in enumerate(piece_bytes)
            if text and not processor.is_byte(i)
        }

        self.log_weights = alpha * _log_probabilities(processor, list(ids.values()))
        self._leading_space = processor.encode("a", out_type=str)[0].startswith("▁")
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._lengths = np.array([len(text) for text in piece_bytes])
        self._joined = np.zeros(1 << 16, bool)
        self._joined[[a << 8 | b for text in ids for a, b in zip(text, text[1:])]] = (
            True
        )

        # All pieces ending at a node are suffixes of the longest, so suffix links chain them.
        self._next_shorter = np.full(len(piece_bytes), _NONE)
        for text, piece in ids.items():
            suffixes = (ids[text[i:]] for i in range(1, len(text)) if text[i:] in ids)
            self._next_shorter[piece] = next(suffixes, _NONE)

        # Trie of reversed pieces. Transition i leads to state i + 1, and state 0 is the root.
        suffixes = sorted({text[i:] for text in ids for i in range(len(text))})
        states = {text: state for state, text in enumerate([b"", *suffixes])}
        self._steps = pd.Index([states[text[1:]] << 8 | text[0] for text in suffixes])
        self._piece_after = np.array([ids.get(text, _NONE) for text in suffixes])

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample one segmentation per text, determined only by the text and its seed."""
        data, bounds = to_bytes(texts)
        if self._leading_space:
            non_empty = np.diff(bounds) > 0
            data = np.insert(data, bounds[:-1][non_empty], 32)
            bounds = bounds + sizes_to_offsets(non_empty)

        # Every path visits the nodes that no piece crosses, so the spans between them are
        # independent, and the forward pass only needs to run once per distinct span.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[bounds] = True
        span_bounds = np.flatnonzero(is_boundary)
        spans = from_bytes(data, span_bounds).dictionary_encode()
        longest, log_totals, last_nodes = self._filter_forward(
            *to_bytes(spans.dictionary)
        )

        # The random draw at a node is a hash of the text's seed and the node's offset in the text.
        hash_bases = mix64(seeds.view(np.uint64)) - bounds[:-1].view(np.uint64)
        hash_bases = np.repeat(
            hash_bases, np.diff(np.searchsorted(span_bounds, bounds))
        )
        nodes = last_nodes[spans.indices.to_numpy()]
        positions = span_bounds[1:]
        piece_ending_at = np.full(len(data) + 1, _NONE, np.int32)
        while len(nodes) >= _MIN_VECTORISED_SIZE:
            pieces = self._draw_edges(
                longest, log_totals, nodes, _hash_to_uniform(hash_bases, positions)
            )
            piece_ending_at[positions] = pieces
            nodes = nodes - self._lengths[pieces]
            positions = positions - self._lengths[pieces]
            active = np.flatnonzero(longest[nodes] != _NONE)
            nodes = nodes[active]
            positions = positions[active]
            hash_bases = hash_bases[active]
        for node, position, hash_base in zip(nodes, positions, hash_bases):
            steps_back = np.arange(
                position - span_bounds[np.searchsorted(span_bounds, position) - 1]
            )
            pieces = self._draw_edges(
                longest,
                log_totals,
                node - steps_back,
                _hash_to_uniform(hash_base, position - steps_back),
            )
            visited = _follow_jumps(self._lengths[pieces])
            piece_ending_at[position - visited] = pieces[visited]
        ends = np.flatnonzero(piece_ending_at != _NONE)
        offsets = np.searchsorted(ends, bounds, "right")
        return pa.ListArray.from_arrays(
            offsets, piece_ending_at[ends], mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode piece ids to UTF-8 bytes. Control pieces and null ids produce no bytes."""
        data, piece_bounds = to_bytes(self._spellings.take(ids.flatten()))
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = from_bytes(data, piece_bounds[sizes_to_offsets(counts)]).cast(
            pa.binary()
        )
        if self._leading_space:
            stripped = pc.binary_replace_slice(texts, 0, 1, "")
            texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
        return pc.if_else(ids.is_valid(), texts, None)

    def _filter_forward(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's longest incoming piece, the log of the total weight of all paths to
        it, and the last node of each span. A span of n bytes has n + 1 nodes."""
        sizes = np.diff(bounds)
        first_nodes = bounds[:-1] + np.arange(len(bounds) - 1)
        has_byte = np.ones(len(data) + len(sizes), bool)
        has_byte[first_nodes] = False
        longest = self._longest_pieces(np.insert(data, bounds[:-1], 0), has_byte)

        log_totals = np.zeros(len(longest))
        size_order = np.argsort(sizes)
        starts = first_nodes[size_order]
        sorted_sizes = sizes[size_order]
        vectorised_steps = (
            sorted_sizes[-_MIN_VECTORISED_SIZE]
            if len(sizes) >= _MIN_VECTORISED_SIZE
            else 0
        )
        for offset in range(1, vectorised_steps + 1):
            nodes = starts[np.searchsorted(sorted_sizes, offset) :] + offset
            pieces = longest[nodes]
            log_totals[nodes] = self._through(log_totals, nodes, pieces)
            while len(
                active := np.flatnonzero(
                    (pieces := self._next_shorter[pieces]) != _NONE
                )
            ):
                nodes, pieces = nodes[active], pieces[active]
                log_totals[nodes] = np.logaddexp(
                    log_totals[nodes], self._through(log_totals, nodes, pieces)
                )
        remaining_nodes = ranges(
            first_nodes + vectorised_steps + 1, np.maximum(sizes - vectorised_steps, 0)
        )
        self._filter_singly(longest, log_totals, remaining_nodes)
        return longest, log_totals, first_nodes + sizes

    def _filter_singly(
        self, longest: np.ndarray, log_totals: np.ndarray, nodes: np.ndarray
    ) -> None:
        """Fill ``log_totals`` in place, one node at a time. ``nodes`` must be sorted ascending."""
        arrays = (
            longest,
            log_totals,
            self._lengths,
            self.log_weights,
            self._next_shorter,
        )
        longest, log_totals, lengths, log_weights, next_shorter = map(
            memoryview, arrays
        )
        for node in memoryview(nodes):
            piece, log_total = longest[node], -math.inf
            while piece != _NONE:
                path_score = log_totals[node - lengths[piece]] + log_weights[piece]
                log_total = max(log_total, path_score) + math.log1p(
                    math.exp(-abs(log_total - path_score))
                )
                piece = next_shorter[piece]
            log_totals[node] = log_total

    def _longest_pieces(
        self, prev_byte: np.ndarray, has_byte: np.ndarray
    ) -> np.ndarray:
        longest = np.where(has_byte, self._byte_ids[prev_byte], _NONE)
        nodes = np.flatnonzero(has_byte)
        cursors = nodes
        states = np.zeros(len(nodes), np.int64)
        while len(nodes):
            transitions = self._steps.get_indexer(states << 8 | prev_byte[cursors])
            active = np.flatnonzero((transitions >= 0) & has_byte[cursors])
            nodes = nodes[active]
            cursors = cursors[active] - 1
            states = transitions[active] + 1
            pieces = self._piece_after[states - 1]
            matched = np.flatnonzero(pieces != _NONE)
            longest[nodes[matched]] = pieces[matched]
        return longest

    def _through(
        self, log_totals: np.ndarray, nodes: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total weight of all paths that reach ``nodes`` via ``pieces``."""
        return log_totals[nodes - self._lengths[pieces]] + self.log_weights[pieces]

    def _draw_edges(
        self,
        longest: np.ndarray,
        log_totals: np.ndarray,
        nodes: np.ndarray,
        draws: np.ndarray,
    ) -> np.ndarray:
        """Choose each node's incoming piece by inverse transform sampling over its suffix chain."""
        sampled = longest[nodes]
        pending, pieces = np.arange(len(nodes)), sampled
        while len(pending):
            draws = draws - np.exp(
                self._through(log_totals, nodes, pieces) - log_totals[nodes]
            )
            pieces = self._next_shorter[pieces]
            active = np.flatnonzero((draws >= 0) & (pieces != _NONE))
            pending = pending[active]
            nodes = nodes[active]
            pieces = pieces[active]
            draws = draws[active]
            sampled[pending] = pieces
        return sampled


def _hash_to_uniform(hash_bases: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (mix64(hash_bases + positions.view(np.uint64)) >> 11) * 2.0**-53


def _follow_jumps(jumps: np.ndarray) -> np.ndarray:
    """Return the positions visited by starting at 0 and advancing by ``jumps[position]``."""
    visited = np.zeros(len(jumps), bool)
    jumps = memoryview(jumps)
    position = 0
    while position < len(jumps):
        visited[position] = True
        position += jumps[position]
    return np.flatnonzero(visited)


def _piece_to_bytes(processor: SentencePieceProcessor, piece: int) -> bytes:
    token = processor.id_to_piece(piece)
    if processor.is_byte(piece):
        return bytes.fromhex(token[3:5])
    if (
        processor.is_control(piece)
        or processor.is_unknown(piece)
        or processor.is_unused(piece)
    ):
        return b""
    return token.replace("▁", " ").encode()


def _log_probabilities(
    processor: SentencePieceProcessor, normal_ids: list[int]
) -> np.ndarray:
    """Return each piece's log probability. Unigram scores are used as is. BPE scores are integers
    that only rank the merges, so probabilities are derived from the ranks using Zipf's law.
    """
    scores = np.array([processor.get_score(piece) for piece in normal_ids])
    if (scores == np.round(scores)).all():
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    log_probabilities = np.full(processor.vocab_size(), scores.min())
    log_probabilities[normal_ids] = scores
    return log_probabilities
