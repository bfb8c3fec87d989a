"""Tests for capped water-filling allocation and resampling sources to their target sizes."""

import random
import re
from collections import defaultdict

import pytest

from geoloom.functions.sampling import DEFAULT_SEED, random_fraction
from geoloom.llm import mixing, queries, sql
from tests.building import make_df, get_physical_plan, collect_sorted_tuples
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, split_words

DOC_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    ("sizes", "weights", "total_share", "targets"),
    [
        ((100, 200, 300), (1, 1, 1), 1, (200, 200, 200)),
        # The second source exceeds its cap only after the first source's excess is redistributed.
        ((10, 120, 870), (1, 1, 1), 1, (30, 360, 610)),
        ((0, 100, 500), (5, 1, 2), 0.5, (0, 100, 200)),
        ((10, 20, 30), (1, 0, 2), 9, (30, 0, 90)),
    ],
)
def test_water_filling_allocates_capped_targets(
    spark, sizes, weights, total_share, targets
):
    sources_df = make_df(
        spark, list(zip(sizes, weights)), "source_size bigint, weight double"
    )
    allocations = collect_sorted_tuples(
        mixing.allocate_target_sizes(sources_df, total_share, 3),
        "source_size",
        "target",
    )
    assert [target for _, target in allocations] == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ("a", None, "🚉", "B", "\uffff", "", "a")
    sources_df = make_df(spark, list(zip(names)), "source string")
    weights = dict(
        collect_sorted_tuples(mixing.assign_cyclic_weights(sources_df, (1, 2, 3)))
    )
    assert weights == {"": 1, "B": 2, "a": 3, "\uffff": 1, "🚉": 2, None: 3}


def test_sampled_source_sizes_are_within_half_a_document_of_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_DRAW_RANGES", 16)
    rng = random.Random(1)
    names = ["hot"] * 3000 + ["mid"] * 700 + [None] * 500 + ["rare"] * 9
    df = make_df(
        spark,
        [(n, name, rng.randrange(200)) for n, name in enumerate(names)],
        DOC_SIZES_SCHEMA,
    )
    weights_df = make_df(
        spark, [("hot", 1), ("mid", 2), (None, 1), ("rare", 3)], WEIGHTS_SCHEMA
    )
    mixed_df = mixing.mix_sources(df, weights_df)

    by_source = defaultdict(list)
    for row in mixed_df.collect():
        by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for *_, target in by_source) == pytest.approx(
        sum(k[1] for k in by_source)
    )
    for (_, size, target), rows in by_source.items():
        assert size == sum(row.size for row in rows)
        assert abs(sum(row.size * row.copies for row in rows) - target) <= 100
        assert {row.copies for row in rows} <= {
            target // size,
            min(3, target // size + 1),
        }

    assert collect_sorted_tuples(
        mixing.mix_sources(df.repartition(5), weights_df)
    ) == collect_sorted_tuples(mixed_df)
    assert collect_sorted_tuples(
        mixing.mix_sources(df, weights_df, seed=2)
    ) != collect_sorted_tuples(mixed_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "empty", 0),
        (3, "unweighted", 10),
    ]
    df = make_df(spark, rows, DOC_SIZES_SCHEMA).selectExpr(
        "*", "9 target", "9 copies", "9 epochs", "9 plan"
    )
    weights_df = make_df(
        spark,
        [("a", 1), ("empty", 1), ("absent", 1), ("unweighted", None)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mixing.mix_sources(df, weights_df)
    assert collect_sorted_tuples(
        mixed_df, "doc_id", "source_size", "target", "copies", "epochs"
    ) == [
        (None, 10, 20, 2, 9),
        *[(1, 10, 20, 2, 9)] * 2,
        (2, 0, 0, 0, 9),
        (3, 10, 0, 0, 9),
    ]
    copies = collect_sorted_tuples(mixing.explode_copies(mixed_df), "doc_id", "copy_no")
    assert copies == [(None, 0), (None, 1), (1, 0), (1, 0), (1, 1), (1, 1)]
    empty_df = df.limit(0)
    assert (
        mixing.mix_sources(
            empty_df, mixing.assign_cyclic_weights(empty_df, (1,))
        ).count()
        == 0
    )


def test_size_is_word_count(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000)]
    sizes = collect_sorted_tuples(
        mixing.with_size(documents(spark, texts)), "doc_id", "size"
    )
    assert [size for _, size in sizes] == [len(split_words(text)) for text in texts]


def test_source_mix_matches_sql_without_python_udfs(spark, tables_dir):
    mixed_df = queries.source_mix(spark, tables_dir)
    assert_matches_sql(
        mixed_df.toArrow(), connect_duckdb(tables_dir), sql.SOURCE_TARGETS_SQL
    )
    assert not re.search("Python|Arrow", get_physical_plan(mixed_df))


def test_source_mix_matches_sequential_reference(spark, tables_dir):
    df = queries.read_table(spark, tables_dir, "documents")
    random_expr = random_fraction(["doc_id"], "mix", DEFAULT_SEED)
    by_source = defaultdict(list)
    for _, doc_id, source, text in collect_sorted_tuples(
        df.selectExpr(random_expr, "doc_id", "source", "text")
    ):
        by_source[source].append((doc_id, len(split_words(text))))
    sizes = {
        source: sum(size for _, size in by_source[source])
        for source in sorted(by_source)
    }
    weights = {source: 1 + i % 3 for i, source in enumerate(sizes)}
    targets = {}
    while weights:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if level * weights[source] > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(3 * sizes[source], level * weights.pop(source))

    expected = []
    for source, docs in by_source.items():
        epochs, remainder = divmod(targets[source], sizes[source])
        for doc_id, size in docs:
            expected.append((doc_id, size * (epochs + (size / 2 < remainder))))
            remainder -= size
    assert collect_sorted_tuples(
        queries.source_mix(spark, tables_dir), "doc_id", "taken"
    ) == sorted(expected)
