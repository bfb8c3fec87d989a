"""Jobs that run the corpus operators with standard parameters on a directory of Parquet tables.

The tables are ``documents (doc_id, text, source)``, ``labels (doc_id, quality, toxic)``,
``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import (
    centroids,
    extraction,
    jaccard,
    mixing,
    quality,
    simhash,
    toxicity,
    warc,
)
from geoloom.llm.alignment import align_tokens
from geoloom.llm.language_model import score_documents
from geoloom.llm.neighbours import nearest_neighbours
from geoloom.llm.pieces import sample_pieces
from geoloom.llm.token_files import read_token_files, write_token_files
from geoloom.operators.joins import broadcast_if_small
from geoloom.storage.scratch import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
DIMENSIONS, COMPONENT_SCALE = 64, 256
CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED = 40, 5, 2


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR, to the folder with {name}"
        )
    return Path(directory, name)


def fit_moderation_chain(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the two labelled abuse categories: ``spam``, then ``toxic``."""
    categories = labels.selectExpr("doc_id", "1 - quality AS spam", "toxic")
    return toxicity.fit_chain(documents, categories, ["spam", "toxic"])


def packed_token_ids(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read back each one's offset, length and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, tables_dir, "documents"), output_path, tokenizer_path, END_ID
    )
    return read_token_files(spark, output_path, as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's statistics, filter result, and any learned rule that rejects it."""
    documents = read_table(spark, tables_dir, "documents")
    rules = quality.learn_quality_rules(
        documents, read_table(spark, tables_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality.apply_quality_rules(documents, rules)
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    pages = read_table(spark, tables_dir, "pages")
    extracted = extraction.extract_main_text(pages, extraction.fit_block_weights(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the documents."""
    is_training = F.expr("crc32(string(doc_id)) % 10 <> 0")
    return score_documents(read_table(spark, tables_dir, "documents"), is_training)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and the probability of each category."""
    documents = read_table(spark, tables_dir, "documents")
    chain = fit_moderation_chain(documents, read_table(spark, tables_dir, "labels"))
    scored = toxicity.classify(documents, chain)
    return scored.select("doc_id", "toxic", "toxic_probability", "spam_probability")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all vectors for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"), NUM_NEIGHBOURS
    )


def sampled_pieces(
    spark: SparkSession, tables_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes losslessly."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = sample_pieces(read_table(spark, tables_dir, "documents"), model_path)
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def archived_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, then read back their records.

    The archives were just written, so corrupt records raise an error instead of being skipped.
    """
    output_path = output_dir or new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), output_path)
    error_expr = "raise_error(concat(problem, ' at byte ', offset, ' of ', file_path))"
    valid_records = warc.read_warc(spark, output_path).filter(
        f"if(problem IS NULL, true, {error_expr} IS NULL)"
    )
    digest_expr = "substring_index(payload_digest, ':', -1) AS payload_digest"
    return valid_records.selectExpr(
        "page_id", "payload_bytes", digest_expr, "record_type", "refers_to"
    )


def archive_gaps(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover records from all WARC archives in ``tables_dir`` and report unrecoverable bytes."""
    return warc.salvage_warc(
        spark, tables_dir, output_dir or new_scratch_path(spark, "salvaged")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard.cluster_near_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    documents = read_table(spark, tables_dir, "documents")
    doc_sizes = materialize(
        mixing.with_size(documents).select("doc_id", "source", "size")
    )
    mixed = mixing.mix_sources(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    sampled_words_expr = "size * copies AS taken"
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words_expr,
        "source",
        "copies",
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    components = simhash.fingerprint_components(
        read_table(spark, tables_dir, "documents")
    )
    fingerprint_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return components.selectExpr("doc_id", fingerprint_expr, "component_id")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each vector to one of 40 clusters, with inertia metrics and a centroid digest."""
    vectors = read_table(spark, tables_dir, "embeddings")
    points = centroids.quantize_embeddings(vectors, DIMENSIONS, COMPONENT_SCALE)
    clustering = centroids.cluster_points(
        points, CLUSTERS, CLUSTER_ROUNDS, seed=CLUSTER_SEED
    )
    metrics = {
        "cluster_inertia": "try_cast(inertia AS bigint)",
        "inertia": "try_cast(sum(inertia) OVER () AS bigint)",
        "centroid_sha256": "sha2(array_join(centroid, ','), 256)",
    }
    metric_exprs = (f"{expr} AS {name}" for name, expr in metrics.items())
    clusters = broadcast_if_small(
        clustering.clusters.selectExpr("cluster", *metric_exprs), CLUSTERS
    )
    return clustering.members.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", *metrics
    )


def token_alignments(
    spark: SparkSession, tables_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarise the alignment of each document's byte-level and SentencePiece tokens."""
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_MODEL)
    )
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), *tokenizer_paths)
    count_columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    digest_expr = "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    return aligned.selectExpr("doc_id", *count_columns, digest_expr)
