"""Tests for the shingle similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from geoloom.llm import buckets, minhash, queries
from geoloom.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from geoloom.llm.minhash import SimilarityConfig
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    documents,
    prose,
    split_words,
)


def brute_force_duplicates(
    texts: list[str | None], width: int = 5, threshold: float = 0.8
) -> list[tuple]:
    shingles = [
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        for words in (split_words(text and text.lower()) for text in texts)
    ]
    link_counts, cluster_ids = Counter(), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            link_counts.update([a, b])
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [(n, cluster_ids[n], link_counts[n]) for n in range(len(texts))]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def numbers(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize("part_texts", [1000, 7])
def test_clusters_and_link_counts_match_brute_force(spark, part_texts):
    variants = [apply_random_edits(prose(1, 200), n % 6, n) for n in range(90)]
    chain = [numbers(1000 + 8 * n, 1100 + 8 * n) for n in range(12)]
    at_and_below_threshold = [
        numbers(0, 104),
        numbers(0, 84),
        numbers(200, 304),
        numbers(200, 283),
    ]
    shared_passage = [f"{prose(2, 70)} {prose(n, 50)}" for n in range(10, 40)]
    long_texts = [
        prose(3, 60_000),
        apply_random_edits(prose(3, 60_000), 300, 1),
        prose(3, 30_000),
    ]
    texts = [
        *variants,
        *chain,
        *at_and_below_threshold,
        *shared_passage,
        *long_texts,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["TWO\nWORDS", "x " * 9, "x " * 90]
    random.Random(1).shuffle(texts)
    result_df = cluster_near_duplicates(documents(spark, texts), part_texts=part_texts)
    assert collect_sorted_tuples(result_df) == brute_force_duplicates(texts)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows each join assigns to tiles."""
    counts = []
    original_tile_members = buckets.tile_members

    def tile_members_spy(*args):
        members_df = original_tile_members(*args)
        counts.append(members_df.count())
        return members_df

    monkeypatch.setattr(buckets, "tile_members", tile_members_spy)
    return counts


def test_loosely_similar_group_is_tiled_once_across_bands(spark, tile_rows):
    size, num_parts = 500, 20
    texts = [apply_random_edits(prose(1, 300), 3 + n % 2, n) for n in range(size)]
    actual = collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, texts), part_texts=size // num_parts)
    )
    assert (
        actual == brute_force_duplicates(texts)
        and len({links for *_, links in actual}) > 20
    )
    assert tile_rows[0] < 1.5 * size * num_parts


def test_tile_row_count_is_linear_in_dense_cluster_size(spark, tile_rows):
    size, original = 3000, prose(1, 200)
    texts = [
        original,
        *(apply_random_edits(original, 1, n) for n in range(1, size)),
        apply_random_edits(original, 15, 0),
    ]
    actual = collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, texts), part_texts=50)
    )
    assert actual == [*((n, 0, size - 1) for n in range(size)), (size, size, 0)]
    assert tile_rows[0] < SimilarityConfig().bands * size


def test_supports_custom_shingle_width_and_threshold(spark):
    texts = [apply_random_edits(prose(n % 3, 60), n // 2, n) for n in range(45)]
    config = SimilarityConfig(shingle_words=2, threshold=0.5, bands=60, band_size=2)
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, texts), config)
    ) == brute_force_duplicates(texts, 2, 0.5)


@pytest.mark.parametrize("compared", [32, 96, 160])
def test_pairs_are_pruned_when_posterior_falls_below_tolerance(compared):
    def posterior(matches: int) -> float:
        grid = (np.arange(100_000) + 0.5) / 100_000
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = SimilarityConfig().matches_needed(compared)
    assert (
        posterior(min_matches - 1)
        < SimilarityConfig().tolerance
        <= posterior(min_matches)
    )


@pytest.mark.parametrize(
    ("shift", "stages", "survivors"), [(10, 5, 300), (40, 5, 0), (80, 1, 0)]
)
def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs_early(
    shift, stages, survivors
):
    starts = [1000 * n + offset for n in range(300) for offset in (0, shift)]
    hashes, bounds = minhash.hash_shingles(
        pa.array([numbers(n, n + 94) for n in starts]), 5
    )
    signatures = minhash.compute_signatures(hashes, bounds, SimilarityConfig())
    left_indices = np.arange(0, 600, 2)
    candidates, _ = minhash.prune_candidate_pairs(
        signatures, left_indices, left_indices + 1, SimilarityConfig().stages()[:stages]
    )
    assert len(candidates) == survivors


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (7, prose(1)),
        *[(3, prose(1))] * 2,
        (9, apply_random_edits(prose(1), 1, 1)),
        (4, prose(2)),
    ]
    rows += [(None, prose(2)), (5, None), (6, "")]
    df = make_df(spark, rows, TEXTS_SCHEMA).selectExpr(
        "*", "1 class_id", "2 row", "3 place", "4 digest"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_tuples(deduplicated_df.drop("text")) == [
        (doc_id, 1, 2, 3, 4) for doc_id in (None, 3, 4, 5)
    ]


def test_handles_no_duplicates_and_empty_input(spark):
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, ["a", "b"]))
    ) == [(0, 0, 0), (1, 1, 0)]
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_sample_document_clusters_match_brute_force(spark, tables_dir):
    rows = collect_sorted_tuples(
        queries.read_table(spark, tables_dir, "documents"), "doc_id", "text"
    )
    expected = brute_force_duplicates([text for _, text in rows])
    actual = collect_sorted_tuples(queries.near_duplicate_classes(spark, tables_dir))
    assert actual == [(rows[n][0], rows[root][0], links) for n, root, links in expected]
