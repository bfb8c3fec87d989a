"""Tests for SentencePiece segmentation sampling: distribution, seeding and decoding."""

import math
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from geoloom.llm import queries
from geoloom.llm.piece_lattice import PieceLattice
from geoloom.llm.pieces import decode_pieces, sample_pieces
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    collect_by_id,
    documents,
    prose,
)


@pytest.fixture(scope="module")
def model():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def processor(model):
    return SentencePieceProcessor(model_file=str(model))


@pytest.fixture(scope="module")
def lattice(model):
    return PieceLattice(model.read_bytes(), alpha=0.1)


def enumerate_segmentations(processor, text: str) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    splits = (
        (processor.piece_to_id(text[:i]), text[i:]) for i in range(1, len(text) + 1)
    )
    in_vocab = (
        (piece, suffix) for piece, suffix in splits if not processor.is_unknown(piece)
    )
    return [
        (piece, *tail)
        for piece, suffix in in_vocab
        for tail in enumerate_segmentations(processor, suffix)
    ]


@pytest.mark.parametrize("text", ["therein", "to  été"])
def test_segmentations_are_sampled_in_proportion_to_weight(lattice, processor, text):
    n_samples = 60_000
    paths = enumerate_segmentations(processor, "▁" + text.replace(" ", "▁"))
    weights = {path: math.exp(lattice.log_weights[list(path)].sum()) for path in paths}
    counts = Counter(
        map(
            tuple,
            lattice.sample(pa.array([text] * n_samples), np.arange(n_samples)).tolist(),
        )
    )
    assert len(counts) > 20 and set(counts) <= set(paths)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[path] - expected) < 5 * math.sqrt(expected) + 2


def make_unigram_model(probabilities: dict[str, float]) -> bytes:
    """Build a synthetic unigram model with byte fallback, serialized as a SentencePiece protobuf."""

    def serialize_piece(name: str, score: float, piece_type: int) -> bytes:
        text = name.encode()
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    normal, unknown, byte = 1, 2, 6
    pieces = [
        serialize_piece("<unk>", 0, unknown),
        *(serialize_piece(f"<0x{b:02X}>", 0, byte) for b in range(256)),
    ]
    pieces += [
        serialize_piece(name, math.log(prob), normal)
        for name, prob in probabilities.items()
    ]
    byte_fallback = b"\x12\x03\x98\x02\x01"
    return b"".join(pieces) + byte_fallback


def test_unigram_sampling_matches_model_probabilities():
    probs = {
        "▁": 0.2,
        "a": 0.25,
        "b": 0.15,
        "ab": 0.12,
        "▁a": 0.18,
        "ba": 0.07,
        "aba": 0.03,
    }
    model = make_unigram_model(probs)
    n_samples = 60_000
    processor = SentencePieceProcessor(model_proto=model)
    texts = pa.array(["abab"] * n_samples)
    seeds = np.arange(n_samples)
    counts = Counter(
        map(tuple, PieceLattice(model, alpha=1).sample(texts, seeds).tolist())
    )
    weights = {
        path: math.prod(probs[processor.id_to_piece(piece)] for piece in path)
        for path in enumerate_segmentations(processor, "▁abab")
    }
    assert set(counts) == set(weights)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[path] - expected) < 5 * math.sqrt(expected)
    best = PieceLattice(model, alpha=500).sample(pa.array(["abab bañ"]), seeds[:1])
    assert best.tolist() == [processor.encode("abab bañ")]


def test_large_alpha_selects_best_segmentation(model, processor):
    high_alpha_lattice = PieceLattice(model.read_bytes(), alpha=500)
    paths = enumerate_segmentations(processor, "▁unfathomed")
    best = max(paths, key=lambda path: high_alpha_lattice.log_weights[list(path)].sum())
    assert (
        high_alpha_lattice.sample(pa.array(["unfathomed"] * 50), np.arange(50)).tolist()
        == [list(best)] * 50
    )


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text(" \n▁ab語🚉"), min_size=1, max_size=5))
def test_text_round_trips_with_lattice_and_sentencepiece_decoders(
    lattice, processor, texts
):
    ids = lattice.sample(pa.array(texts), np.arange(len(texts)))
    assert lattice.decode(ids).cast(pa.string()).tolist() == texts
    assert [processor.decode(piece_ids) for piece_ids in ids.tolist()] == texts


def test_sampling_depends_only_on_row_and_seed(spark, model):
    df = documents(spark, [prose(n // 2) for n in range(30)])
    baseline = collect_by_id(sample_pieces(df, model))
    repartitioned = collect_by_id(
        sample_pieces(df.filter("doc_id % 3 = 0").repartition(3), model)
    )
    reseeded = collect_by_id(sample_pieces(df, model, seed=2))
    assert all(row == baseline[n] for n, row in repartitioned.items())
    assert all(row.piece_ids != baseline[n].piece_ids for n, row in reseeded.items())
    assert baseline[0].piece_ids != baseline[1].piece_ids


def test_sampling_text_without_whitespace_is_independent_of_batching(lattice):
    texts = pa.array(
        [
            pattern * repeats
            for pattern in ("a", "-", "the")
            for repeats in range(100, 130)
        ]
    )
    seeds = np.arange(len(texts))
    unbatched = [
        lattice.sample(texts[n : n + 1], seeds[n : n + 1])[0].as_py() for n in seeds
    ]
    assert lattice.sample(texts, seeds).tolist() == unbatched


def test_edge_case_and_long_rows_round_trip(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 250_000), "a" * 500_000]),
        *[(None, "no id")] * 2,
    ]
    df = make_df(spark, rows, TEXTS_SCHEMA).selectExpr(
        "*", "'x' AS piece_ids", "'x' AS lossless"
    )
    encoded = sample_pieces(df, model)
    assert collect_sorted_tuples(
        decode_pieces(encoded.drop("text"), model), "doc_id", "text"
    ) == collect_sorted_tuples(df, "doc_id", "text")
    results = collect_sorted_tuples(
        encoded, "doc_id", "piece_ids", "n_pieces", "lossless"
    )
    assert results[0] == results[1] and results[2:4] == [
        (0, None, 0, True),
        (1, [], 0, True),
    ]
    assert all(
        lossless and count == len(ids or []) for _, ids, count, lossless in results
    )
    assert decode_pieces(sample_pieces(df.limit(0), model), model).count() == 0


def test_decodes_externally_generated_ids(spark, model, processor):
    id_lists = [
        [1, *processor.encode("Hello  world"), 2],
        [processor.piece_to_id("<0xFF>"), None],
    ]
    df = make_df(
        spark, list(enumerate(id_lists)), "doc_id bigint, piece_ids array<int>"
    )
    assert collect_sorted_tuples(decode_pieces(df, model), "text") == [
        ("Hello  world",),
        ("�",),
    ]


def test_sample_documents_round_trip(spark, tables_dir, processor):
    docs = collect_by_id(queries.read_table(spark, tables_dir, "documents"))
    encoded = collect_by_id(queries.sampled_pieces(spark, tables_dir))
    assert all(
        processor.decode(encoded[n].piece_ids) == row.text for n, row in docs.items()
    )
