"""Score documents with a backoff n-gram model trained on corpus-wide counts.

The model is never pruned, broadcast or collected. Documents are tokenised once, in blocks of
bounded size. Distributed aggregations give each block the global statistics for its own n-grams:
their counts, one length at a time, then the number of distinct followers of each history. Each
block uses these to build the part of the automaton reachable from its texts, and scores them.

Only an aggregation's responses are materialized, at about one byte per n-gram. Its shuffle is
released before the next one starts, so the keys of at most one aggregation are on disk at a time.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from geoloom.llm import tallies
from geoloom.llm.arrays import sizes_to_offsets, mix64
from geoloom.llm.automaton import END, ROOT, BackoffAutomaton, build_ngram_tree
from geoloom.llm.text import hash_texts, rebatch, split_words
from geoloom.operators.ordering import zip_with_index
from geoloom.session import get_max_parallelism, limit_arrow_batch_size
from geoloom.storage.scratch import materialize_and_release

_BLOCKS_PER_TASK = 2

_BLOCK_SCHEMA = (
    "word_count bigint, token_count bigint, doc_ids array<bigint>, "
    "is_training binary, lengths binary, tokens binary, word_steps binary"
)
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_documents(
    documents: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    discount: float = 0.75,
    pseudo_count: float = 0.1,
    block_bytes: int = 8 << 20,
    ngrams_per_hub: int = 2_000_000,
    fan_out: int = 4096,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score the full ``text`` of every row.

    Tokens are the ASCII-lowercased words plus one end token. N-grams are identified by 64-bit
    hashes. Returns for each row:

    * ``doc_id``, ``held_out``, ``n_tokens``, and ``n_known``, its number of in-vocabulary tokens;
    * ``train_tokens``: the total number of training tokens;
    * ``base_score`` and ``score``: the text's log10 probability using unigrams and using n-grams
      up to ``order``; and the per-token ``perplexity``, derived from ``score``.

    A null or empty text has only the end token, and a null ``is_training`` is false. Duplicate rows
    are all counted and scored, regardless of id. With no training rows, all scores are 0. Other
    columns are ignored, and empty input gives empty output. The last three options only affect how
    the work is partitioned.
    """
    if order < 1 or not 0 < discount <= 1 or pseudo_count <= 0:
        raise ValueError(
            "order and pseudo_count must be positive, and discount within (0, 1]"
        )
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    input_df = documents.select(
        col("doc_id").cast("bigint"),
        "text",
        coalesce(is_training, lit(False)).alias("train"),
    )
    # Responses are matched to a block by position, so its content must never be recomputed.
    tokenised = input_df.mapInArrow(partial(_tokenise, block_bytes), _BLOCK_SCHEMA)
    blocks = zip_with_index(tokenised, "block").withColumn("block", expr("int(block)"))
    size_exprs = (
        "count(*)",
        "coalesce(sum(word_count), 0)",
        "coalesce(sum(token_count), 0)",
    )
    n_blocks, n_words, n_tokens = blocks.selectExpr(*size_exprs).first()
    n_partitions = max(
        math.ceil(n_blocks / _BLOCKS_PER_TASK),
        min(n_blocks, get_max_parallelism(spark)),
        1,
    )

    def aggregate(
        name: str, df: DataFrame, ngram_order: int, request_fn: Callable, n_keys: int
    ) -> DataFrame:
        levels = tallies.plan_levels(
            max(math.ceil(n_keys / ngrams_per_hub), 1), max(2, fan_out)
        )
        requests = _map_blocks(
            df, ngram_order, partial(request_fn, levels[0]), tallies.REQUEST_SCHEMA
        )
        return materialize_and_release(
            tallies.aggregate_requests(requests, levels, name, n_partitions)
        )

    max_ngrams = [n_words, *[n_tokens] * (order - 1)]
    responses = [
        aggregate(f"counts_{length}", blocks, length, _build_count_requests, n_keys)
        for length, n_keys in enumerate(max_ngrams, 1)
    ]
    with_counts = _join_responses(blocks, responses, n_partitions)
    responses.append(
        aggregate(
            "followers",
            with_counts,
            order,
            _build_follower_requests,
            sum(max_ngrams[:-1]),
        )
    )
    score_fn = partial(_score_block, discount, pseudo_count)
    scores = _map_blocks(
        _join_responses(blocks, responses, n_partitions), order, score_fn, _SCORE_SCHEMA
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


class _Block:
    """A deserialized block with its n-gram tree and the global hash key of each n-gram."""

    def __init__(self, row: dict, order: int):
        self.row = row
        self.lengths = tallies.unpack(row["lengths"]).view(np.int64)
        self.tokens = tallies.unpack(row["tokens"]).view(np.int64)
        self.is_training = tallies.unpack(row["is_training"]).astype(bool)
        self.tree = build_ngram_tree(
            self.tokens, np.repeat(self.is_training, self.lengths), order
        )

        word_hashes = np.cumsum(tallies.unpack(row["word_steps"]))
        self.keys = np.zeros(len(self.tree.token), np.uint64)
        for level in self.tree.levels:
            history_keys = self.keys[self.tree.history[level]]
            self.keys[level] = mix64(history_keys) + word_hashes[self.tree.token[level]]
        self.n_histories = self.tree.levels[-1].start
        # The empty n-gram, which holds the total token count, is grouped with the unigrams.
        self.keys_by_length = np.split(
            self.keys, [level.start for level in self.tree.levels[1:]]
        )

    def counts(self) -> tallies.KeyTotals:
        """Return the corpus-wide counts of this block's n-grams of all lengths."""
        parts = (
            tallies.match_responses(keys, self.row[f"counts_{length}"])
            for length, keys in enumerate(self.keys_by_length, 1)
        )
        return tallies.KeyTotals(*map(np.concatenate, zip(*parts)))

    def repeated_histories(self, counts: np.ndarray) -> np.ndarray:
        """Return the indices of histories that need a follower count lookup.

        A history seen at most once needs none, as its follower count equals its own count.
        """
        return np.flatnonzero(counts[: self.n_histories] > 1)


def _tokenise(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, block_bytes):
        words = split_words(pc.ascii_lower(batch["text"]))
        hashes = hash_texts(words.vocabulary)
        # Sort by descending frequency, then by hash, so token ids and hash deltas compress well.
        vocab_order = np.lexsort(
            [hashes, -np.bincount(words.ids, minlength=len(hashes))]
        )
        tokens = np.insert(
            1 + np.argsort(vocab_order)[words.ids], np.cumsum(words.counts), END
        )
        hashes = np.concatenate([hash_texts(pa.array([""])), hashes[vocab_order]])
        yield pa.record_batch(
            {
                "word_count": [len(hashes)],
                "token_count": [len(tokens)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "is_training": [
                    tallies.pack(batch["train"].to_numpy(zero_copy_only=False))
                ],
                "lengths": [tallies.pack(words.counts + 1)],
                "tokens": [tallies.pack(tokens)],
                "word_steps": [tallies.pack(np.diff(hashes, prepend=np.uint64(0)))],
            }
        )


def _map_blocks(
    blocks: DataFrame,
    order: int,
    block_fn: Callable[[_Block], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield block_fn(_Block(row, order))

    return blocks.mapInArrow(map_partition, schema)


def _join_responses(
    blocks: DataFrame, responses: list[DataFrame], n_partitions: int
) -> DataFrame:
    """Left-join the responses to their blocks.

    Spark cannot estimate the size of these few rows, so it must not coalesce or broadcast them.
    """
    joined = blocks.repartitionById(n_partitions, "block")
    for response in responses:
        joined = joined.join(
            response.repartitionById(n_partitions, "block").hint("merge"),
            "block",
            "left",
        )
    return joined


def _build_count_requests(
    level: tallies.AggregationLevel, block: _Block
) -> pa.RecordBatch:
    """Build count requests for the highest-order n-grams in the block's tree."""
    keys = block.keys_by_length[-1]
    counts = block.tree.counts
    return tallies.build_requests(
        block.row["block"], keys, counts[len(counts) - len(keys) :], level
    )


def _build_follower_requests(
    level: tallies.AggregationLevel, block: _Block
) -> pa.RecordBatch:
    """Build requests for the number of distinct followers of each repeated history.

    To avoid double counting, only the first block that counted an n-gram reports it as a follower.
    """
    counts, is_first = block.counts()
    is_first[ROOT] = False
    histories = block.repeated_histories(counts)
    followers = np.bincount(block.tree.history[is_first], minlength=block.n_histories)
    return tallies.build_requests(
        block.row["block"], block.keys[histories], followers[histories], level
    )


def _score_block(discount: float, pseudo_count: float, block: _Block) -> pa.RecordBatch:
    counts = block.counts().totals
    histories = block.repeated_histories(counts)
    followers = np.minimum(counts, 1)
    followers[histories] = tallies.match_responses(
        block.keys[histories], block.row["followers"]
    ).totals
    automaton = BackoffAutomaton(block.tree, counts, followers, discount, pseudo_count)
    sum_per_doc = partial(np.add.reduceat, indices=sizes_to_offsets(block.lengths)[:-1])
    return pa.record_batch(
        {
            "doc_id": pa.array(block.row["doc_ids"], pa.int64()),
            "held_out": ~block.is_training,
            "n_tokens": block.lengths,
            "n_known": sum_per_doc(np.sign(counts[1 + block.tokens])),
            "train_tokens": np.full(len(block.lengths), counts[ROOT]),
            "base_score": sum_per_doc(automaton.token_weights[block.tokens]),
            "score": sum_per_doc(automaton.read(block.tokens)),
        }
    )
