"""Tests for the backoff automaton and distributed n-gram counts against a recursive reference."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from geoloom.llm import queries, sql
from geoloom.llm.arrays import argsort_with_run_starts
from geoloom.llm.automaton import END, BackoffAutomaton, build_ngram_tree
from geoloom.llm.language_model import score_documents
from geoloom.session import get_max_parallelism
from tests.building import make_df, get_physical_plan, collect_sorted_tuples
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    collect_by_id,
    documents,
    prose,
)


class ReferenceModel:
    """N-gram model with interpolated absolute discounting; the empty token is both BOS and EOS."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        ngrams = (ngram for text in texts for ngram in self.longest_grams(text))
        self.counts = Counter(ngram[i:] for ngram in ngrams for i in range(len(ngram)))
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.totals = Counter(ngram[:-1] for ngram in self.counts.elements())

    def longest_grams(self, text: str | None) -> list[tuple]:
        words = (b"", *(text or "").encode().lower().split(), b"")
        return [
            words[max(0, end - self.order) : end] for end in range(2, len(words) + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        count, history = self.counts[ngram], ngram[:-1]
        total = self.totals[history]
        followers = self.followers[history]
        if len(ngram) == 1:
            return (count + 0.1) / (total + 0.1 * (followers + 1))
        backoff_prob = self.chance(ngram[1:])
        return (
            (max(count - 0.75, 0) + 0.75 * followers * backoff_prob) / total
            if total
            else backoff_prob
        )


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, 100), (2, 100), (2, 4), (3, 100), (4, 4)]
)
def test_distributed_scores_match_reference_model(spark, order, fan_out):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(prose, range(40)),
        prose(3).upper(),
        prose(99, 30_000),
    ]
    scored_df = score_documents(
        documents(spark, texts),
        expr("doc_id % 4 <> 0"),
        order=order,
        block_bytes=3_000,
        ngrams_per_hub=5_000,
        fan_out=fan_out,
    )
    model = ReferenceModel([text for n, text in enumerate(texts) if n % 4], order)
    rows = collect_by_id(scored_df)
    assert "Broadcast" not in get_physical_plan(scored_df)
    for doc_id, text in enumerate(texts):
        ngrams = model.longest_grams(text)
        n_known = sum(ngram[-1:] in model.counts for ngram in ngrams)
        assert rows[doc_id][1:5] == (
            doc_id % 4 == 0,
            len(ngrams),
            n_known,
            model.totals[()],
        )
        base_score = sum(math.log10(model.chance(ngram[-1:])) for ngram in ngrams)
        score = sum(math.log10(model.chance(ngram)) for ngram in ngrams)
        assert rows[doc_id][5:] == pytest.approx(
            (base_score, score, 10 ** (-score / len(ngrams)))
        )


def test_skewed_input_is_rebalanced_to_two_blocks_per_task(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    num_tasks = 2 * get_max_parallelism(spark)
    df = documents(spark, [*map(prose, range(2 * num_tasks))])
    skewed_df = df.repartitionById(5, expr("int(least(doc_id, 3))"))
    scored_df = score_documents(skewed_df, lit(True), block_bytes=1)
    assert (
        collect_sorted_tuples(scored_df.groupBy(spark_partition_id()).count(), "count")
        == [(2,)] * num_tasks
    )


@pytest.mark.parametrize("history", [[], [1], [1, 2], [3, 3], [4], [2, 4]])
def test_transition_probabilities_sum_to_one(history):
    train_tokens = [1, 2, 3, END, 1, 2, 1, 2, END, 3, END]
    probes = [[*history, token, END] for token in range(5)]
    tokens = np.concatenate([train_tokens, *probes])
    tree = build_ngram_tree(tokens, np.arange(len(tokens)) < len(train_tokens), 3)
    followers = np.bincount(
        tree.history[1:][tree.counts[1:] > 0], minlength=len(tree.counts)
    )
    log_probs = BackoffAutomaton(tree, tree.counts, followers, 0.75, 0.1).read(tokens)
    next_token_log_probs = log_probs[len(train_tokens) :].reshape(5, -1)[
        :, len(history)
    ]
    assert (10**next_token_log_probs).sum() == pytest.approx(1)


def test_word_order_affects_held_out_scores(spark):
    texts = ["red fox runs home", "home runs fox red", *["the red fox runs home"] * 5]
    rows = collect_by_id(score_documents(documents(spark, texts), expr("doc_id > 1")))
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[0].base_score > rows[1].score


def test_default_model_uses_trigram_context(spark):
    texts = [
        "new york times",
        "old york times",
        *["new york times", "old york minster"] * 5,
    ]
    rows = collect_by_id(score_documents(documents(spark, texts), expr("doc_id > 1")))
    assert rows[0].score > rows[1].score + 0.5


def test_scores_corpus_of_empty_texts_without_trigrams(spark):
    scored_df = score_documents(documents(spark, [None, "", " "]), lit(True))
    assert collect_sorted_tuples(scored_df, "n_tokens", "train_tokens") == [(1, 3)] * 3


@pytest.mark.parametrize(
    "values", [[], [7], [2**63 + 1, 5, 2**63, 2**63 + 1, 4, 2**64 - 1, 5]]
)
def test_argsort_runs_distinguish_keys_differing_only_in_low_bits(values):
    values = np.array(values, np.uint64)
    order, starts = argsort_with_run_starts(values)
    assert order.tolist() == np.argsort(values, kind="stable").tolist()
    assert values[order[starts]].tolist() == np.unique(values).tolist()


def test_handles_edge_case_rows_no_training_data_and_empty_input(spark):
    df = make_df(spark, [(None, "a"), (1, "a b"), (1, "a b")], TEXTS_SCHEMA)
    df = df.selectExpr("*", "0 AS score", "0 AS train", "0 AS block")
    scored_df = score_documents(df, expr("doc_id > 0"))
    counts = [row[:5] for row in collect_sorted_tuples(scored_df)]
    assert counts == [(None, True, 2, 2, 6), *[(1, False, 3, 3, 6)] * 2]
    untrained_df = score_documents(df, lit(False))
    assert (
        collect_sorted_tuples(
            untrained_df, "n_known", "train_tokens", "base_score", "score"
        )
        == [(0,) * 4] * 3
    )
    assert score_documents(df.limit(0), lit(True)).count() == 0


def test_sample_scores_match_sql_and_beat_unigram_baseline(spark, tables_dir):
    scores = queries.language_scores(spark, tables_dir).toArrow()
    assert_matches_sql(scores, connect_duckdb(tables_dir), sql.UNIGRAM_SCORES_SQL)
    held_out = [row for row in scores.to_pylist() if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0
