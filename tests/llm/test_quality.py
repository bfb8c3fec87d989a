"""Tests for text statistics, decision list learning and quality filtering. Low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from geoloom.llm import decision_list, quality, queries, sql
from geoloom.llm.decision_list import Condition, DecisionList, Rule, learn_decision_list
from tests.building import make_df, get_physical_plan, collect_sorted_tuples
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    documents,
    prose,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
POINTS_SCHEMA = "x double, y double, z double, bad boolean"


def counted_by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\x01 ", "1 ", "10 ", "#|", "\n", "\r\n"]
    random_texts = ["".join(rng.choices(fragments, k=size)) for size in range(90)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx ",
        *random_texts,
        prose(1, 100_000),
    ]
    actual = collect_sorted_tuples(
        quality.with_statistics(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert [row[1:] for row in actual] == list(map(counted_by_hand, texts))


def make_labeled_points(seed: int, count: int, noise: float) -> list[tuple]:
    rng = random.Random(seed)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(count)]
    true_labels = [x > 0.7 and y <= 0.4 or z > 0.9 for x, y, z in points]
    return [
        (*point, label != (rng.random() < noise))
        for point, label in zip(points, true_labels)
    ]


def test_sequential_covering_recovers_rules_from_noisy_labels(spark):
    learned = learn_decision_list(
        make_df(spark, make_labeled_points(1, 3000, 0.04), POINTS_SCHEMA), "xyz", "bad"
    )
    rule_signatures = {
        frozenset((c.statistic, c.above) for c in rule.conditions)
        for rule in learned.rules
    }
    assert {
        frozenset({("x", True), ("y", False)}),
        frozenset({("z", True)}),
    } <= rule_signatures
    assert len(learned.rules) <= 5
    held_out = make_df(spark, make_labeled_points(2, 2000, 0), POINTS_SCHEMA)
    assert held_out.filter(f"bad <> ({learned.first_match()} IS NOT NULL)").count() < 20


def test_first_matching_rule_takes_precedence(spark):
    rules = [Rule((Condition(name, True, 0.5),), 1, 1) for name in "xy"]
    df = make_df(spark, [(1.0, 1.0), (0.5, 1.0), (0.0, 0.0)], "x double, y double")
    matched = df.selectExpr(DecisionList(tuple(rules)).first_match()).collect()
    assert [row[0] for row in matched] == ["x > 0.5", "y > 0.5", None]


def test_uninformative_examples_produce_no_rules(spark):
    constant_features = [(1.0, 1.0, 1.0, label) for label in (True, False, False)] * 9
    single_class = [(*row[:3], False) for row in make_labeled_points(1, 30, 0)]
    for rows in (
        [],
        constant_features,
        single_class,
        [(None, float("nan"), 1.0, True)] * 5,
    ):
        assert (
            learn_decision_list(make_df(spark, rows, POINTS_SCHEMA), "xyz", "bad")
            == DecisionList()
        )


def test_learned_rules_reject_multiple_noise_types_in_unlabeled_documents(spark):
    noise_fns = {0: str.upper, 1: lambda text: text.replace(" ", "### ")}
    texts = [noise_fns.get(n % 7, str)(prose(n)) for n in range(280)]
    labels = [(n, int(n % 7 > 1), None) for n in range(140)]
    labels += [labels[0], (None, 0, 0), (200, None, 0), (999, 0, 0)]
    corpus = documents(spark, texts)
    rules = quality.learn_quality_rules(
        corpus, make_df(spark, labels, LABELS_SCHEMA), max_examples=100
    )
    assert sum(rule.covered for rule in rules.rules) < 40
    verdicts = collect_sorted_tuples(
        quality.apply_quality_rules(corpus, rules), "doc_id", "base_failed", "kept"
    )
    assert verdicts == [(n, False, n % 7 > 1) for n in range(280)]


def test_base_rules_handle_boundary_values_and_edge_case_rows(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_distinct)), *["x"] * n_repeated])

    rows = [
        (1, make_text(49, 0)),
        (2, make_text(50, 0)),
        (3, make_text(30, 30)),
        (4, make_text(30, 31)),
        (5, None),
    ]
    rows += [(None, ""), rows[1]]
    df = make_df(spark, rows, TEXTS_SCHEMA).selectExpr(
        "*", "7 words", "7 KEPT", "7 n_words", "7 `a.b`"
    )
    result = quality.apply_quality_rules(df, DecisionList())
    assert collect_sorted_tuples(result.filter("kept"), "doc_id", "words", "`a.b`") == [
        (2, 7, 7)
    ] * 2 + [(3, 7, 7)]
    assert result.filter("base_failed").count() == 4


def test_empty_tables(spark):
    rules = quality.learn_quality_rules(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert quality.apply_quality_rules(documents(spark, []), rules).count() == 0


def test_quality_verdicts_match_sql_and_use_single_native_pass(spark, tables_dir):
    verdicts = queries.quality_verdicts(spark, tables_dir)
    assert_matches_sql(
        verdicts.toArrow(), connect_duckdb(tables_dir), sql.TEXT_STATISTICS_SQL
    )
    plan = get_physical_plan(verdicts.filter("kept"))
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("sort_array(") == 1
    )


@pytest.mark.parametrize("seed", range(20))
def test_grow_rule_selects_highest_gain_condition_at_each_step(seed):
    rng = np.random.default_rng(seed)
    rows = np.rec.fromarrays(
        rng.integers(0, 6, (3, 60)).astype(float), names=list("xyz")
    )
    labels = (rows.x > 2) & (rows.y < 4) ^ (rng.random(60) < 0.1)
    remaining = list(zip(rows, labels))

    def filter_examples(condition: Condition) -> list:
        name = condition.statistic
        above = condition.above
        threshold = condition.threshold
        return [
            (row, label) for row, label in remaining if (row[name] > threshold) == above
        ]

    def foil_gain(condition: Condition) -> float:
        after = [label for _, label in filter_examples(condition)]
        before = [label for _, label in remaining]
        return (
            sum(after) * math.log2(np.mean(after) / np.mean(before))
            if any(after)
            else 0
        )

    conditions = decision_list._grow_rule(rows, labels, 4)
    candidates = [Condition(*args) for args in product("xyz", (False, True), range(6))]
    assert len(conditions) > 1
    for condition in conditions:
        assert foil_gain(condition) == pytest.approx(max(map(foil_gain, candidates)))
        remaining = filter_examples(condition)


def test_gain_ties_are_broken_by_widest_gap_then_statistic_order():
    narrow, wide = [0.0, 4, 5, 9], [0.0, 1, 8, 9]
    rows = np.rec.fromarrays([narrow, wide, wide], names=list("xyz"))
    (condition,) = decision_list._grow_rule(
        rows, np.array([False, False, True, True]), 4
    )
    assert (condition.statistic, condition.above) == ("y", True)
