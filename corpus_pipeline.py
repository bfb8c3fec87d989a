"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last preserve their input columns, regardless of name, and every stage returns
an empty DataFrame for empty input. The two filters are trained on the ``documents`` and ``labels``
tables in the input directory, so their models do not depend on upstream filtering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from geoloom.llm import jaccard, mixing, quality, queries, toxicity
from geoloom.llm.pieces import sample_each_copy
from geoloom.storage.scratch import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including null or empty text."""
    rules = quality.learn_quality_rules(*_read_labelled_corpus(spark, sf_dir))
    return (
        quality.apply_quality_rules(_wrap_row_in_struct(docs), rules)
        .filter("kept")
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic. Null text is treated as empty."""
    chain = queries.fit_moderation_chain(*_read_labelled_corpus(spark, sf_dir))
    return (
        toxicity.classify(_wrap_row_in_struct(docs), chain)
        .filter("NOT toxic")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's smallest id and all null-id rows."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times to match the target source weights.

    Null or empty text has size 0, null is treated as its own source, and duplicate rows are counted
    separately.
    """
    sized_df = mixing.with_size(_wrap_row_in_struct(docs, "doc_id", "source"))
    mixed_df = mixing.mix_sources(
        sized_df, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )
    return mixing.explode_copies(mixed_df).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with sampled ``piece_ids``, ``n_pieces`` and a ``lossless`` flag.

    Segmentation is sampled separately for each copy of a document. Null text yields null ids and
    empty text yields an empty array. Existing columns with these three names are overwritten.
    """
    return sample_each_copy(
        docs, queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    ).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet under ``output_dir``, which the next stage reads back. ``output_dir``
    defaults to a new directory in the shared checkpoint location.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _read_labelled_corpus(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return [queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")]


def _wrap_row_in_struct(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs and nest the original in ``row`` to avoid column collisions."""
    return docs.select("text", *extra_cols, struct("*").alias("row"))
