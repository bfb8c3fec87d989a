"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Tokens are small integers, and ``END`` terminates each text. In a history, ``END`` marks the start
of the next text, so many texts can be scored as a single stream.
"""

from typing import NamedTuple

import numpy as np

from geoloom.llm.arrays import argsort_with_run_starts, approximate_argsort

END = 0
ROOT = 0

# Tokens per lane. The stream is split into lanes that are scored together in vectorized steps.
_LANE = 32


class NgramTree(NamedTuple):
    """A trie of the distinct n-grams in a stream, sorted by length, history and last token.

    Node ``ROOT`` is the empty n-gram and node ``1 + t`` is the unigram for token ``t``. ``history``
    points to the n-gram without its last token, and ``suffix`` to the n-gram without its first.
    """

    history: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    counts: np.ndarray
    levels: list[slice]


def build_ngram_tree(
    tokens: np.ndarray, count_mask: np.ndarray, order: int
) -> NgramTree:
    """Build a trie of all n-grams up to length ``order`` that do not cross text boundaries.

    Only occurrences that end on a token selected by ``count_mask`` are counted.
    """
    tokens, vocab_size = tokens.astype(np.int32), np.int64(tokens.max() + 1)
    history = [np.full(1 + vocab_size, ROOT)]
    suffix = [np.full(1 + vocab_size, ROOT)]
    token = [[END], np.arange(vocab_size)]
    counts = [[count_mask.sum()], np.bincount(tokens[count_mask], minlength=vocab_size)]
    levels = [slice(1, 1 + vocab_size)]
    node_ids = 1 + tokens
    follows_end = np.roll(tokens, 1) == END
    for length in range(2, order + 1):
        history_ids = np.roll(node_ids, 1)
        positions = np.flatnonzero((history_ids >= 0) & ((length == 2) | ~follows_end))
        sort_order, starts = argsort_with_run_starts(
            (history_ids * vocab_size + tokens)[positions]
        )
        positions = positions[sort_order]
        first_positions = positions[starts]
        ngram_ids = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(positions))
        )
        history.append(history_ids[first_positions])
        token.append(tokens[first_positions])
        suffix.append(node_ids[first_positions])
        counts.append(
            np.bincount(ngram_ids[count_mask[positions]], minlength=len(starts))
        )
        levels.append(slice(levels[-1].stop, levels[-1].stop + len(starts)))
        node_ids = np.full(len(tokens), -1, np.int32)
        node_ids[positions] = levels[-1].start + ngram_ids
    columns = (
        np.concatenate(parts, dtype=np.int32)
        for parts in (history, token, suffix, counts)
    )
    return NgramTree(*columns, levels)


class BackoffAutomaton:
    """A backoff model restricted to the states and arcs reachable by one tree's n-grams.

    Each history seen in training is a state, and each seen n-gram is an arc from its history. A
    token with no matching arc backs off along the failure arc to the next shorter history, adding
    the backoff weight. Smoothing is interpolated absolute discounting over additively smoothed
    unigrams::

        P(w | h) = max(count(h w) - discount, 0) / count(h) + failure(h) * P(w | h[1:])
        failure(h) = discount * followers(h) / count(h)
        P(w) = (count(w) + pseudo_count) / (tokens + pseudo_count * (distinct tokens + 1))

    ``counts`` and ``followers`` (number of distinct next tokens) cover the full training corpus.
    """

    def __init__(
        self,
        tree: NgramTree,
        counts: np.ndarray,
        followers: np.ndarray,
        discount: float,
        pseudo_count: float,
    ):
        unigrams = tree.levels[0]
        highest_order = tree.levels[-1]
        backoff_weights = np.where(
            followers > 0, discount * followers / np.maximum(counts, 1), 1.0
        )
        probs = (counts + pseudo_count) / (
            counts[ROOT] + pseudo_count * (followers[ROOT] + 1)
        )
        for level in tree.levels[1:]:
            history = tree.history[level]
            discounted = np.maximum(counts[level] - discount, 0) / np.maximum(
                counts[history], 1
            )
            probs[level] = (
                discounted + backoff_weights[history] * probs[tree.suffix[level]]
            )

        targets = np.where(counts > 0, np.arange(len(counts)), ROOT)
        targets[highest_order] = targets[tree.suffix[highest_order]]
        targets[tree.token == END] = targets[1 + END]
        is_arc = counts > 0
        is_arc[unigrams], is_arc[ROOT] = True, False

        self.token_weights = np.log10(probs[unigrams])
        self._order = len(tree.levels)
        self._arcs = self._arc_keys(tree.history[is_arc], tree.token[is_arc])
        self._arc_weights = np.log10(probs[is_arc])
        self._arc_targets = targets[is_arc]
        self._failure_weights = np.log10(backoff_weights[: highest_order.start])
        self._failure_targets = tree.suffix[: highest_order.start]

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a stream, in one left-to-right pass.

        A state depends only on the last ``order - 1`` tokens, so each lane starts that many tokens
        early to find its initial state. The stream ends with ``END``, so the first lane can wrap
        around.
        """
        lane_starts = np.arange(0, len(tokens), _LANE)
        states = np.full(len(lane_starts), ROOT)
        weights = np.empty((_LANE, len(lane_starts)))
        for step in range(1 - self._order, _LANE):
            states, log_probs = self._advance(
                states, tokens.take(lane_starts + step, mode="wrap")
            )
            weights[max(step, 0)] = log_probs
        return weights.T.ravel()[: len(tokens)]

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            # Look up arcs in ascending key order for CPU cache locality.
            pending = pending[
                approximate_argsort(self._arc_keys(states[pending], tokens[pending]))
            ]
            sources = states[pending]
            keys = self._arc_keys(sources, tokens[pending])
            arcs = np.searchsorted(self._arcs, keys, "right") - 1
            found = self._arcs[arcs] == keys
            log_probs[pending] += np.where(
                found, self._arc_weights[arcs], self._failure_weights[sources]
            )
            states[pending] = np.where(
                found, self._arc_targets[arcs], self._failure_targets[sources]
            )
            pending = pending[~found]
        return states, log_probs

    def _arc_keys(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * len(self.token_weights) + tokens
