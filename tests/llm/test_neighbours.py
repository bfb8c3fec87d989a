"""Tests for vantage-point trees and sharded k-NN search against a brute-force reference."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet

from geoloom.llm import neighbours, queries, sql
from geoloom.llm.neighbours import nearest_neighbours, recall
from geoloom.llm.vantage_tree import VantageTree
from tests.building import make_df, collect_sorted_tuples
from tests.comparing import connect_duckdb

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            int(n) for n in np.argsort(-scores, kind="stable")[: k + 1] if n != query_id
        ][:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    return results


def make_varied_norm_vectors(
    norm_distribution: str, size: int, dimensions: int
) -> np.ndarray:
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(size, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if norm_distribution == "one long":
        vectors[7] *= 100
        return vectors
    return vectors * rng.lognormal(0, 1, (size, 1))


def run_search(
    vectors: np.ndarray, query_count: int, factor: float
) -> tuple[list[tuple], float]:
    """Return the (query, neighbour) pairs and the fraction of all pairs compared."""
    tree = VantageTree(np.arange(len(vectors)), vectors, leaf_size=16)
    result = tree.search(np.arange(query_count), vectors[:query_count], 10, factor)
    pairs = list(zip(result.queries.tolist(), result.ids.tolist()))
    return pairs, result.compared / query_count / len(vectors)


@pytest.mark.parametrize("dimensions", [1, 3, 24])
def test_factor_one_is_exact_with_varied_norms(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(1500, dimensions)) * rng.lognormal(0, 1.5, (1500, 1))
    expected = [(row[0], row[2]) for row in brute_force_knn(vectors, range(60), 10)]
    assert run_search(vectors, 60, factor=1)[0] == expected


@pytest.mark.parametrize("stretch", [1e15, 1e200])
def test_large_norm_outlier_does_not_materialize_all_pairs(stretch):
    vectors = np.random.default_rng(5).normal(size=(4000, 8))
    vectors[-1] *= stretch
    tracemalloc.start()
    try:
        pairs, _ = run_search(vectors, 200, factor=1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert pairs == [
        (row[0], row[2]) for row in brute_force_knn(vectors, range(200), 10)
    ]
    assert peak_bytes < 200 * len(vectors) * vectors.itemsize


def test_larger_factor_reduces_comparisons_with_high_recall():
    vectors = np.random.default_rng(1).normal(size=(8000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    (exact, exact_fraction), (approx, approx_fraction) = (
        run_search(vectors, 100, f) for f in (1, 2)
    )
    assert approx_fraction < exact_fraction / 2 < 0.25
    assert len(set(exact) & set(approx)) >= 0.9 * len(exact)


@pytest.mark.parametrize("dimensions", [6, 64])
@pytest.mark.parametrize("lengths", ["one long", "log-normal"])
def test_larger_factor_maintains_recall_with_varied_norms(lengths, dimensions):
    vectors = make_varied_norm_vectors(lengths, 8000, dimensions)
    (exact, _), (approx, _) = (run_search(vectors, 100, factor) for factor in (1, 2))
    assert len(set(exact) & set(approx)) >= 0.9 * len(exact)


def test_queries_on_clustered_data_probe_few_shards_with_full_recall(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    probed_fractions = []
    original_further_visits = neighbours.further_visits
    vectors = rng.normal(size=(50, 32))[rng.integers(50, size=10_000)]
    vectors += rng.normal(0, 0.15, vectors.shape)

    def further_visits_spy(probes_df, candidates_df, regions, k):
        extra_probes_df = original_further_visits(probes_df, candidates_df, regions, k)
        probed_fractions.append(
            (1 + extra_probes_df.count() / probes_df.count()) / regions.shards
        )
        return extra_probes_df

    monkeypatch.setattr(neighbours, "further_visits", further_visits_spy)
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result_df = nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 20, shard_rows=200)
    assert collect_sorted_tuples(result_df) == brute_force_knn(
        vectors, range(0, 10_000, 50), 20
    )
    assert probed_fractions[0] < 0.1


def test_handles_ties_and_duplicate_vectors_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(2).integers(1, 4, (600, 5)) / 10
    vectors[::3] = 0.3
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    options = {"factor": 1, "leaf_size": 8, "shard_rows": 150, "block_rows": 12}
    result_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20, **options)
    assert collect_sorted_tuples(result_df) == brute_force_knn(
        vectors, range(0, 600, 20), 20
    )


def test_approximate_search_is_independent_of_block_and_batch_size(spark, monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(900, 6))
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    options = {"factor": 4, "leaf_size": 8, "shard_rows": 50}
    expected = collect_sorted_tuples(
        nearest_neighbours(df, df, 5, block_rows=300, **options)
    )
    monkeypatch.setattr("geoloom.llm.neighbours._QUERIES_PER_STEP", 70)
    assert collect_sorted_tuples(nearest_neighbours(df, df, 5, **options)) == expected


def test_handles_invalid_rows_duplicates_and_dimension_mismatches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [-3.0, 0.0]),
        (2, [-4.0, 0.0]),
    ]
    rows += [(3, [1.0, 1.0, 1.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 4)]
    df = make_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS shard", "0 AS score", "0 AS rank"
    )
    result_df = nearest_neighbours(df, df.filter("vec_id NOT IN (1, 2)"), 20)
    assert collect_sorted_tuples(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, -3.0)]
    assert nearest_neighbours(df.limit(0), df, 20).count() == 0
    assert nearest_neighbours(df, df.limit(0), 20).count() == 0


@pytest.mark.parametrize("lengths", ["one long", "log-normal"])
def test_embedding_neighbours_is_exact_on_full_shard_with_varied_norms(
    spark, tmp_path, lengths
):
    size = 16_384
    vectors = make_varied_norm_vectors(lengths, size, 64)
    table = pa.table({"vec_id": np.arange(size), "embedding": list(vectors)})
    parquet.write_table(table, tmp_path / "embeddings.parquet")
    result_df = queries.embedding_neighbours(spark, str(tmp_path)).filter(
        "query_id < 2000"
    )
    assert collect_sorted_tuples(result_df) == brute_force_knn(
        vectors, range(0, 2000, 20), 20
    )


def test_recall_on_sample_embeddings(spark, tables_dir):
    exact_rows = connect_duckdb(tables_dir).sql(sql.EXACT_NEIGHBOURS_SQL).fetchall()
    exact_df = make_df(
        spark, exact_rows, "query_id bigint, rank int, vec_id bigint, score double"
    )
    result_df = queries.embedding_neighbours(spark, tables_dir)
    assert result_df.dtypes == exact_df.dtypes and result_df.count() == len(exact_rows)
    assert recall(result_df, exact_df) >= 0.9
    assert recall(exact_df.filter("rank <= 5"), exact_df) == 0.25
