"""Tests for simulated task failures and synthetic invalid UTF-8 input."""

import pytest
from pyspark import TaskContext

from geoloom.llm import jaccard, queries, token_files, toxicity, warc
from geoloom.llm.extraction import extract_main_text
from geoloom.llm.pieces import decode_pieces, sample_pieces
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import LABELS_SCHEMA, documents, prose


def write_tokens(rows, folder: str):
    tokenizer_path = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    token_files.write_token_files(rows, folder, tokenizer_path, 2, ids_per_file=2_000)
    return collect_sorted_tuples(
        token_files.read_token_files(rows.sparkSession, folder)
    )


def write_archives(rows, folder: str):
    pages_df = rows.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    warc.write_warc(pages_df, folder, file_bytes=4_000)
    return collect_sorted_tuples(
        warc.read_warc(rows.sparkSession, folder), "page_id", "payload", "problem"
    )


@pytest.mark.parametrize(
    ("module", "write"), [(token_files, write_tokens), (warc, write_archives)]
)
def test_write_task_retry_does_not_lose_or_duplicate_records(
    spark, tmp_path, configure, monkeypatch, module, write
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    df = documents(spark, list(map(prose, range(40)))).coalesce(1)
    expected = write(df, str(tmp_path / "first"))
    original_write_files = module._write_files

    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 7 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                raise ConnectionError("executor lost")
            yield batch

    def flaky_write_files(*args):
        return original_write_files(*args[:-1], fail_on_first_attempt(args[-1]))

    monkeypatch.setattr(module, "_write_files", flaky_write_files)
    assert (
        write(df, str(tmp_path / "second")) == expected and (tmp_path / "died").exists()
    )


def test_invalid_utf8_decodes_to_replacement_character(spark, tmp_path):
    valid_df = documents(spark, ["one \ufffd two \ufffd"])
    invalid_text_expr = "concat('one ', string(X'FF'), ' two ', string(X'E2')) AS text"
    invalid_df = valid_df.selectExpr("doc_id", invalid_text_expr)
    model_path = queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    assert write_tokens(invalid_df, str(tmp_path / "a")) == write_tokens(
        valid_df, str(tmp_path / "b")
    )
    decoded_df = decode_pieces(sample_pieces(invalid_df, model_path), model_path)
    assert collect_sorted_tuples(
        decoded_df, *valid_df.columns
    ) == collect_sorted_tuples(valid_df)
    pages_df = invalid_df.selectExpr("doc_id", "concat('<article>', text) AS html")
    assert collect_sorted_tuples(
        extract_main_text(pages_df), *valid_df.columns
    ) == collect_sorted_tuples(valid_df)
    chain = queries.fit_moderation_chain(
        invalid_df, make_df(spark, [(0, 1, 0)], LABELS_SCHEMA)
    )
    assert collect_sorted_tuples(toxicity.classify(invalid_df, chain), "toxic") == [
        (False,)
    ]
    combined_df = invalid_df.union(valid_df.selectExpr("1", "text"))
    assert collect_sorted_tuples(jaccard.cluster_near_duplicates(combined_df)) == [
        (0, 0, 1),
        (1, 0, 1),
    ]
