"""Test cross-tokenizer alignment against both libraries on unsplit, synthetic texts."""

import hashlib
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geoloom.llm import pair_counts, queries, word_memo
from geoloom.llm.alignment import align_tokens, build_token_mapping
from geoloom.llm.perfect_hash import ABSENT, PerfectHash
from geoloom.llm.token_aligner import TokenAligner
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_texts,
    write_table,
)

STAT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
TOKENIZER_EDGE_CASES = [
    "a ",
    " ",
    "  a  b  ",
    "<s> a</s> <0x41> <unk>",
    "x<|endoftext|> y",
    "a;\r b",
]
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


def files() -> list:
    return [
        queries.resolve_tokenizer_path(name)
        for name in (queries.BYTE_TOKENIZER, queries.PIECE_MODEL)
    ]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_file, b_file = map(str, files())
    byte_tokenizer = Tokenizer.from_file(a_file)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=b_file)


def plain_alignment(text: str | None) -> tuple[list, list]:
    """Compute reference alignment groups and links by mapping each byte to its token."""
    byte_tokenizer, sp_model = tokenizers()
    if not text:
        return [], []
    a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_model.encode(text)
    a_ids = a_encoding.ids
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in a_encoding.tokens]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in zip(b_ids, sp_model.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    byte_to_token = (
        [idx for idx, token in enumerate(side) for _ in token]
        for side in (a_bytes, b_bytes)
    )
    groups, links, prev = [], [], (-1, -1)
    for i, j in dict.fromkeys(zip(*byte_to_token)):
        if i != prev[0] and j != prev[1]:
            groups.append(([], []))
        groups[-1][0].extend([a_ids[i]] * (i != prev[0]))
        groups[-1][1].extend([b_ids[j]] * (j != prev[1]))
        links.append((a_ids[i], b_ids[j]))
        prev = i, j
    return groups, links


def format_groups(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_alignment_rows(texts: list[str | None]) -> list[tuple]:
    alignments = list(map(plain_alignment, texts))
    counts = Counter(pair for _, links in alignments for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            format_groups(groups),
        )
        for doc_id, (groups, links) in enumerate(alignments)
    ]


@given(st.sets(st.integers(-(2**63), 2**63 - 1)), st.sets(st.integers(0, 500)))
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, other_keys):
    known, unknown = (
        np.array(list(values), np.int64) for values in (keys, other_keys - keys)
    )
    index = PerfectHash(known)
    assert sorted(index.slots(known)) == list(range(len(keys)))
    assert (index.keys[index.slots(known)] == known).all()
    assert (index.slots(unknown) == ABSENT).all()


def test_perfect_hash_handles_large_input_and_rejects_duplicate_keys():
    keys = np.arange(300_000) << pair_counts.ID_BITS
    index = PerfectHash(keys)
    assert (np.sort(index.slots(keys)) == np.arange(len(keys))).all()
    assert (index.slots(keys + 1) == ABSENT).all()
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(np.array([3, 4, 3]))


def test_count_pairs_with_multilevel_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "FAN_IN", 2)
    monkeypatch.setattr(pair_counts, "STRETCH", 8)
    partial_counts_df = spark.range(0, 500, 1, 7).selectExpr(
        "id % 30 AS pair", "id AS count"
    )
    (totals,) = pair_counts.count_pairs(partial_counts_df)
    counts, is_best = totals.look_up(np.arange(31))
    assert counts.tolist() == [*(sum(range(pair, 500, 30)) for pair in range(30)), 0]
    assert np.flatnonzero(is_best).tolist() == [19]


def test_cached_word_tokenization_matches_full_text_tokenization(monkeypatch):
    monkeypatch.setattr(word_memo, "MEMORY_BYTES", 20_000)
    a_file, b_file = files()
    aligner = TokenAligner(a_file.read_text(), b_file.read_bytes())
    rng = random.Random(2)
    parts = [
        *"    \n\r\t.,'s1é\u00a0\u2003\u3000\x85\x1c\x00日🚉",
        "the",
        "'ll",
        "<s>",
        "\ufeff",
    ]
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)]
        expected = [format_groups(plain_alignment(text)[0]) for text in texts]
        assert aligner.align(pa.array(texts)).groups().to_pylist() == expected


def test_token_alignments_match_python_reference(spark, tables_dir, tmp_path):
    sample = read_sample_texts(tables_dir)
    texts = [
        *sample,
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        prose(1, 60_000),
        "z" * 5_000,
        f"{prose(2)} ▁ lost",
    ]
    input_dir = write_table(documents(spark, texts), tmp_path, "documents")
    result_df = queries.token_alignments(spark, input_dir)
    assert result_df.columns == ["doc_id", *STAT_COLUMNS, "groups_sha256"]
    assert collect_sorted_tuples(result_df) == [
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in reference_alignment_rows(texts)
    ]


def test_alignment_handles_slicing_duplicate_texts_and_column_name_collisions(spark):
    texts = [prose(1), prose(1), prose(2), *TOKENIZER_EDGE_CASES, None]
    doc_counts = Counter(
        pair for text in texts for pair in set(plain_alignment(text)[1])
    )
    df = documents(spark, texts).selectExpr(
        "*", "'x' AS n_best", "7 AS Groups", "1 AS pair"
    )
    aligned_df = align_tokens(df, *files(), pairs_per_slice=len(doc_counts) // 3 + 1)
    assert collect_sorted_tuples(
        aligned_df, "doc_id", *STAT_COLUMNS, "groups"
    ) == reference_alignment_rows(texts)
    mapping = collect_sorted_tuples(
        build_token_mapping(df, *files()), "a_id", "b_id", "documents"
    )
    assert mapping == sorted((*pair, count) for pair, count in doc_counts.items())


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "▁")]])
def test_alignment_handles_input_without_tokens(spark, rows):
    aligned_df = align_tokens(
        make_df(spark, rows, "doc_id bigint, text string"), *files()
    )
    assert collect_sorted_tuples(aligned_df, *STAT_COLUMNS, "groups") == [
        (0, 0, 0, 0, 0, 0, "")
    ] * len(rows)
