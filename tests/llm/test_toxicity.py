"""Tests for the toxicity classifier chain. Nonsense words stand in for insults and threats."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from geoloom.llm import queries, toxicity
from geoloom.llm.arrays import mix64
from geoloom.llm.logistic import fit_logistic, sigmoid, to_sparse
from tests.building import (
    make_df,
    get_physical_plan,
    get_sample_dir,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    documents,
    prose,
    write_table,
)

CATEGORIES = ("insult", "threat", "toxic")
CATEGORY_LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def make_true_labels(number: int) -> tuple[bool, bool, bool]:
    insult, threat = number % 5 == 0, number % 7 == 0
    return insult, threat, insult or threat


def text_of(number: int, length: int = 120) -> str:
    rng = random.Random(number)
    words = prose(number, length).split()
    for present, stem in zip(make_true_labels(number), ("Blorf", "zzyxq")):
        for _ in range(present * max(3, length // 40)):
            words.insert(rng.randrange(len(words)), f"“{stem}{rng.randrange(1000)}”")
    return " ".join(words)


@pytest.fixture(scope="module")
def chain(spark):
    labels = [(n, *map(int, make_true_labels(n))) for n in range(300)]
    labels += [labels[0], (None, 1, 1, 1), (300, None, None, None), (305, None, 0, 1)]
    corpus = documents(spark, list(map(text_of, range(310))))
    return toxicity.fit_chain(
        corpus, make_df(spark, labels, CATEGORY_LABELS_SCHEMA), CATEGORIES
    )


def test_predicts_all_categories_on_held_out_documents(spark, chain):
    rows = [(n, text_of(n, 80_000 if n < 1002 else 120)) for n in range(1000, 1200)]
    result = toxicity.classify(make_df(spark, rows, TEXTS_SCHEMA), chain)
    assert collect_sorted_tuples(result, "doc_id", *CATEGORIES) == [
        (n, *make_true_labels(n)) for n, _ in rows
    ]


def test_detects_toxic_passage_at_end_of_long_clean_text(chain):
    clean_text = text_of(1, 80_000)
    is_toxic = (
        chain.predict(pa.array([clean_text, f"{clean_text} {text_of(5, 300)}"]))[-1]
        > 0.5
    )
    assert is_toxic.tolist() == [False, True]


def test_final_model_uses_earlier_predictions(chain):
    assert (chain.weights[-1][-2:] > 0).all()
    ablated_weights = chain.weights[-1].copy()
    ablated_weights[-2:] = 0
    ablated_chain = toxicity.ClassifierChain(
        CATEGORIES, chain.terms, (*chain.weights[:2], ablated_weights)
    )
    texts = pa.array([text_of(1005)])
    assert chain.predict(texts)[-1] > ablated_chain.predict(texts)[-1]


def test_chain_features_are_out_of_fold_predictions():
    folds = np.arange(200) % 4
    positive = np.arange(200) < 60
    # One term occurs only in the positives of fold 0, the other only in the positives of the remaining folds.
    matrix = to_sparse(
        np.column_stack([positive & (folds == 0), positive & (folds > 0)]) * 0.2
    )
    labels = np.column_stack([positive, positive]).astype(int)
    weights, inputs = toxicity.fit_chain_models(matrix, labels, folds, 0.01)
    assert (
        sigmoid(matrix.with_columns(inputs[:, :1]).times(weights[0]))[positive] > 0.9
    ).all()
    assert (inputs[positive & (folds > 0), 1] > 0.9).all()
    assert (inputs[positive & (folds == 0), 1] < 0.1).all()


def test_logistic_regression_converges():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(500, 6))
    labels = rng.random(500) < sigmoid(features @ np.arange(6))
    weights = fit_logistic(to_sparse(features), labels, np.ones(500), 2.0)
    gradient = features.T @ (sigmoid(features @ weights) - labels) + 2.0 * weights
    assert np.abs(gradient).max() < 0.01


def test_handles_edge_case_rows_and_conflicting_columns(spark, chain):
    df = make_df(
        spark,
        [*((None, text) for text in EDGE_CASE_TEXTS), *[(5, text_of(5))] * 2],
        TEXTS_SCHEMA,
    )
    result = toxicity.classify(
        df.selectExpr("*", "'x' toxic", "'x' toxic_probability"), chain
    )
    assert (
        collect_sorted_tuples(result, "doc_id", "toxic")
        == [(None, False)] * len(EDGE_CASE_TEXTS) + [(5, True)] * 2
    )
    assert get_physical_plan(result.filter("NOT toxic")).count(") ArrowEvalPython") == 1


@pytest.mark.parametrize("labels", [[], [(0, 0, 0, 0), (1, 0, None, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_examples(spark, labels):
    corpus = documents(spark, [text_of(0), None])
    fitted = toxicity.fit_chain(
        corpus, make_df(spark, labels, CATEGORY_LABELS_SCHEMA), CATEGORIES
    )
    assert collect_sorted_tuples(toxicity.classify(corpus, fitted), "toxic") == [
        (False,),
        (False,),
    ]
    assert toxicity.classify(corpus.limit(0), fitted).count() == 0


def test_held_out_precision_and_recall_on_sample_documents(spark):
    corpus, labels = (
        queries.read_table(spark, str(get_sample_dir("sf0.1")), name)
        for name in ("documents", "labels")
    )
    fitted = queries.fit_moderation_chain(corpus, labels.filter("doc_id % 4 > 0"))
    held_out = labels.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS label")
    true_positives, predicted_positives, actual_positives = (
        toxicity.classify(corpus.join(held_out, "doc_id"), fitted)
        .selectExpr("count_if(toxic AND label = 1)", "count_if(toxic)", "sum(label)")
        .first()
    )
    assert (
        true_positives / predicted_positives > 0.98
        and true_positives / actual_positives > 0.9
    )


def reference_probabilities(
    chain: toxicity.ClassifierChain, tokens: list[bytes]
) -> list[float]:
    prefixes = [
        (token[:size], size)
        for token in tokens
        for size in range(4, min(len(token), 8) + 1)
    ]
    packed_prefixes = [
        int.from_bytes(prefix, "little") << 64 - 8 * size for prefix, size in prefixes
    ]
    counts = Counter(mix64(np.array(packed_prefixes, np.uint64)).tolist())
    counts.update(map(xxhash.xxh3_64_intdigest, tokens))
    term_frequencies = (
        counts[term % 2**64] / max(1, len(tokens)) for term in chain.terms.tolist()
    )
    inputs = [*map(math.sqrt, term_frequencies), 1]
    for weights in chain.weights:
        inputs.append(1 / (1 + math.exp(-math.sumprod(inputs, weights))))
    return inputs[-len(chain.weights) :]


def test_toxicity_scores_match_python_reference(spark, tmp_path):
    texts = [*map(text_of, range(150)), f"{text_of(1, 900)} {text_of(5)}", None, ""]
    labels = make_df(
        spark, [(n, int(n % 7 > 0), int(n % 5 == 0)) for n in range(100)], LABELS_SCHEMA
    )
    write_table(labels, tmp_path, "labels")
    input_dir = write_table(documents(spark, texts), tmp_path, "documents")
    chain = queries.fit_moderation_chain(documents(spark, texts), labels)
    expected = []
    for doc_id, text in enumerate(texts):
        tokens = [
            token.encode()
            for token in re.findall(r"\w+|[^\w\s]+", (text or "").lower())
        ]
        n_passages, token_iter = math.ceil(len(tokens) / toxicity.PASSAGE_TOKENS), iter(
            tokens
        )
        passages = (
            [next(token_iter) for _ in range((len(tokens) + n) // n_passages)]
            for n in range(n_passages)
        )
        spam, toxic = map(
            max, zip(*(reference_probabilities(chain, p) for p in (tokens, *passages)))
        )
        expected.append(pytest.approx((doc_id, doc_id % 5 == 0, toxic, spam)))
    assert collect_sorted_tuples(queries.toxicity_scores(spark, input_dir)) == expected


def test_feature_selection_keeps_all_informative_terms(spark):
    toxic_text = " ".join(f"{number:04d}" for number in range(3_000))
    corpus = documents(
        spark, [toxic_text if number % 2 else "harmless" for number in range(60)]
    )
    labels = make_df(
        spark, [(number, 1, number % 2) for number in range(60)], LABELS_SCHEMA
    )
    assert len(queries.fit_moderation_chain(corpus, labels).terms) >= 3_000
