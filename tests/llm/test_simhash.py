"""Tests for SimHash fingerprints and connected components against a Python reference. All texts are synthetic."""

import random
from itertools import combinations

import pytest
import xxhash

from geoloom.llm import queries, simhash
from geoloom.llm.byte_index import find_spanning_edges
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_texts,
    split_words,
    write_table,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_min_reachable_nodes(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_components(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = find_min_reachable_nodes(fingerprints, edges)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )


def test_simhash_components_match_brute_force_reference(spark, tables_dir, tmp_path):
    sample = read_sample_texts(tables_dir)
    near_duplicates = [
        prose(1, 400).replace(" ", f" edit{n} ", 1 + n % 3) for n in range(30)
    ]
    tie_cases = ["a b c d e", "A B C D E", "a b c d a b c d a", "À B", "à b"]
    texts = [*sample, *near_duplicates, *tie_cases, *EDGE_CASE_TEXTS]
    input_dir = write_table(documents(spark, texts), tmp_path, "documents")
    result = queries.simhash_components(spark, input_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    expected = reference_components(dict(enumerate(texts)))
    assert collect_sorted_tuples(result) == expected
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10


def test_fingerprint_does_not_truncate_long_text(spark):
    head = "a b c d " * 70_000
    tail = "w x y z " * 90_000
    result = simhash.with_fingerprint(documents(spark, [head, head + tail]))
    head_hash, full_hash = (
        value % 2**64
        for _, value in collect_sorted_tuples(result, "doc_id", "fingerprint")
    )
    assert head_hash != full_hash == reference_fingerprint(head + tail)


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(4, 2_000), (4, 40), (4, 3), (6, 90)]
)
def test_spanning_edges_preserve_components_for_any_differing_bit_positions(
    spark, max_distance, tile_size
):
    rng = random.Random(3)

    def flip_bits(value: int, byte_positions) -> int:
        return value ^ sum(
            1 << 8 * position + rng.randrange(8) for position in byte_positions
        )

    values = {0, 2**64 - 1}
    for distance in (max_distance, max_distance + 1):
        for byte_positions in combinations(range(8), distance):
            value = rng.getrandbits(64)
            values |= {value, flip_bits(value, byte_positions)}
    values |= {
        flip_bits(0, rng.sample(range(8), rng.randrange(1, 5))) for _ in range(120)
    }
    values = [value - 2**63 for value in values]

    df = make_df(spark, [(value,) for value in values], "fingerprint bigint")
    spanning_edges = collect_sorted_tuples(
        find_spanning_edges(df, max_distance, tile_size).distinct()
    )
    all_edges = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert find_min_reachable_nodes(values, spanning_edges) == find_min_reachable_nodes(
        values, all_edges
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster = [(sum(1 << bit for bit in bits),) for bits in combinations(range(60), 2)]
    n_edges = find_spanning_edges(
        make_df(spark, cluster, "fingerprint bigint"), 4
    ).count()
    assert len(cluster) - 1 <= n_edges < 15 * len(cluster)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(7, "one"), (7, "one"), (None, "one"), (None, "two"), (9, None), (8, " ")]
    df = make_df(spark, rows, "doc_id bigint, text string")
    conflicting_df = df.selectExpr(
        "*", "'x' AS fingerprint", "'y' AS component_id", "1 AS label"
    )
    actual = collect_sorted_tuples(
        simhash.fingerprint_components(conflicting_df), "doc_id", "component_id"
    )
    assert actual == [(None, None), (None, 7), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert (
        dict(simhash.with_fingerprint(conflicting_df).dtypes)["fingerprint"] == "bigint"
    )


def test_handles_empty_table_and_rejects_invalid_max_distance(spark):
    assert simhash.fingerprint_components(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        find_spanning_edges(make_df(spark, [], "fingerprint bigint"), 7)
