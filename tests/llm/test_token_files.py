"""Tests for patched frame-of-reference (PFOR) blocks, the per-word encoder and token files."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geoloom.llm import queries, word_memo
from geoloom.llm.arrays import sizes_to_offsets
from geoloom.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from geoloom.llm.token_encoder import TokenEncoder
from geoloom.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, TEXTS_SCHEMA, documents, prose


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return TokenEncoder(tokenizer_path.read_text("utf-8"))


def encode_texts(encoder: TokenEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 999), st.integers(0, 900), st.integers(0, 32), st.floats(0.1, 100)
)
def test_blocks_round_trip(seed, count, bits, percentile):
    rng = np.random.default_rng(seed)
    values = (rng.integers(0, 2**bits, count) >> rng.integers(0, 9, count)).astype(
        np.uint32
    )
    values[rng.random(count) < 0.02] = 2**32 - 1
    encoded, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(encoded, sizes_to_offsets(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = (1_000_000 + np.arange(BLOCK_SIZE) % 8).astype(np.uint32)
    values[[3, 200]] += 2**18
    header_bytes = 7
    bit_plane_bytes = BLOCK_SIZE // 8
    exception_bytes = 1 + 2
    assert encode_blocks(values, 90)[1].tolist() == [
        header_bytes + 3 * bit_plane_bytes + 2 * exception_bytes
    ]
    assert encode_blocks(values, 100)[1].tolist() == [
        header_bytes + 19 * bit_plane_bytes
    ]
    assert encode_blocks(np.full(BLOCK_SIZE, 7, np.uint32), 90)[1].tolist() == [
        header_bytes
    ]


FRAGMENTS = [*"as'1.,! \n\t\r", "'ll", *"é語\xa0\u2003\x85\x1c", "<|endoftext|>"]


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_encoding_is_correct_after_cache_eviction(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(word_memo, "MEMORY_BYTES", 500)
    for text in map(prose, range(4)):
        assert encode_texts(encoder, [text]) == [ids_of(text)]


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_json = queries.resolve_tokenizer_path("word_bpe_49k.json").read_text(
        "utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_texts(TokenEncoder(tokenizer_json), EDGE_CASE_TEXTS) == expected


def test_token_files_contain_all_rows_in_id_order(
    spark, tmp_path, tokenizer_path, ids_of, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000), *map(prose, range(60))]
    sorted_rows = [(None, "no id"), (-5, "a"), (-5, "a"), (-5, "b"), *enumerate(texts)]
    df = make_df(spark, sorted_rows[::-1], TEXTS_SCHEMA).selectExpr(
        "*", "1 AS start", "2 AS ids"
    )
    manifest = write_token_files(
        df, str(tmp_path), tokenizer_path, 2, ids_per_file=1_000
    )
    assert manifest.count() > 8

    expected = [[*ids_of(text), 2] for _, text in sorted_rows]
    starts = sizes_to_offsets([len(ids) for ids in expected]).tolist()
    actual = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert actual == list(zip(starts, (doc_id for doc_id, _ in sorted_rows), expected))


def test_block_index_supports_range_reads(spark, tmp_path, tokenizer_path, ids_of):
    text = prose(1, 2_000)
    write_token_files(documents(spark, [text]), str(tmp_path), tokenizer_path, 2)
    with pa.OSFile(str(next(tmp_path.glob("*.tokens")))) as source:
        for start, stop in ((0, 1), (255, 257), (256, 512), (700, 700), (1000, 3001)):
            assert (
                TokenFile(source).ids(start, stop).tolist() == ids_of(text)[start:stop]
            )
        with pytest.raises(ValueError, match="complete"):
            TokenFile(pa.BufferReader(source.read_at(source.size() - 1, 0)))


def test_handles_empty_input_and_rejects_non_empty_directory(
    spark, tmp_path, tokenizer_path
):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path, 2
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(tmp_path), tokenizer_path, 2)


def test_sample_document_checksums_match_python_reference(spark, tables_dir, ids_of):
    corpus = queries.read_table(spark, tables_dir, "documents")
    expected = []
    start = 0
    for doc_id, text in collect_sorted_tuples(corpus, "doc_id", "text"):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        collect_sorted_tuples(queries.packed_token_ids(spark, tables_dir)) == expected
    )
