"""Per-stage and end-to-end corpus pipeline tests. Low-quality and toxic texts are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from geoloom.llm import queries
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import LABELS_SCHEMA, EDGE_CASE_TEXTS, prose, write_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
CONFLICTING_COLUMNS = (
    "kept",
    "toxic",
    "size",
    "copies",
    "row",
    "class_id",
    "n_words",
    "target",
)
EDGE_CASE_ROWS = [
    (None, prose(7), None),
    (1, None, None),
    (2, "", None),
    *[(3, prose(8), None)] * 2,
]
CLEAN_DOC_IDS = [n for n in range(200) if n % 5 > 1]


def make_text(doc_id: int) -> str:
    bad_texts = {
        0: prose(doc_id).replace(" ", " ### "),
        1: f"blorf {prose(doc_id)} blorf, blorf",
    }
    return bad_texts.get(doc_id % 5, prose(doc_id))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rows = [
        (n, make_text(n), "hot" if n < 150 else ("a", None)[n % 2]) for n in range(200)
    ]
    rows += [(300, make_text(2), "a"), (301, f"{make_text(3)} more", "a"), rows[4]]
    rows += [
        (302, " ".join(f"word{n}" for n in range(40_000)), "hot"),
        (None, prose(999), "a"),
    ]
    rows += [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 400)]
    labels = [(n, int(n % 5 != 0), int(n % 5 == 1)) for n in range(120)]
    input_dir = tmp_path_factory.mktemp("corpus")
    write_table(make_df(spark, labels, LABELS_SCHEMA), input_dir, "labels")
    df = make_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"'own' AS {c}" for c in CONFLICTING_COLUMNS)
    )
    return write_table(df, input_dir, "documents")


def test_each_stage_consumes_previous_stage_output(spark, corpus, tmp_path):
    encoded = corpus_pipeline.run(spark, corpus, str(tmp_path))
    input_df = queries.read_table(spark, corpus, "documents")
    *stage_dfs, mixed = (
        spark.read.parquet(f"{tmp_path}/{n}") for n, _ in corpus_pipeline.STAGES[:-1]
    )
    for df in (*stage_dfs, mixed):
        assert df.dtypes == input_df.dtypes and set(collect_sorted_tuples(df)) <= set(
            collect_sorted_tuples(input_df)
        )

    quality_ids, non_toxic_ids, deduped_ids = (
        [n for (n,) in collect_sorted_tuples(df, "doc_id")] for df in stage_dfs
    )
    assert quality_ids == [
        None,
        *sorted([4, *(n for n in range(200) if n % 5)]),
        300,
        301,
        302,
    ]
    assert non_toxic_ids == [None, *sorted([4, *CLEAN_DOC_IDS]), 300, 301, 302]
    assert deduped_ids == [None, *CLEAN_DOC_IDS, 302]

    copy_counts = mixed.groupBy("source", "doc_id").count()
    assert set(collect_sorted_tuples(copy_counts, "source", "count")) == {
        (None, 3),
        ("a", 3),
        ("hot", 1),
    }
    model_path = queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    decode = SentencePieceProcessor(model_file=str(model_path)).decode
    decoded = [
        (doc_id, decode(ids))
        for doc_id, ids in collect_sorted_tuples(encoded, "doc_id", "piece_ids")
    ]
    assert decoded == collect_sorted_tuples(mixed, "doc_id", "text")
    assert encoded.select("piece_ids").distinct().count() == mixed.count()


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [None, 3, 3]),
        ("toxicity", [None, 1, 2, 3, 3]),
        ("near_duplicates", [None, 1, 3]),
        ("source_mix", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_null_empty_and_duplicate_rows(spark, corpus, stage, kept):
    docs = make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, corpus)
    assert collect_sorted_tuples(result) == [
        next(row for row in EDGE_CASE_ROWS if row[0] == doc_id) for doc_id in kept
    ]


def test_encode_pieces_handles_edge_case_rows_and_conflicting_columns(spark, corpus):
    extra_columns = (
        f"'own' AS {name}"
        for name in ("piece_ids", "n_pieces", "lossless", "copy_no", "row")
    )
    docs = make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    rows, repartitioned_rows = (
        collect_sorted_tuples(corpus_pipeline.encode_pieces(spark, df, corpus))
        for df in (docs, docs.repartition(3))
    )
    assert rows == repartitioned_rows
    assert [row[:4] for row in rows] == [
        (n, None, "own", "own") for n, *_ in EDGE_CASE_ROWS
    ]
    assert [row[4:] for row in rows[1:3]] == [(None, 0, True), ([], 0, True)] and rows[
        3
    ] != rows[4]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_table(make_df(spark, [], LABELS_SCHEMA), tmp_path, "labels")
    input_dir = write_table(make_df(spark, [], DOCUMENTS_SCHEMA), tmp_path, "documents")
    assert corpus_pipeline.run(spark, input_dir).count() == 0
