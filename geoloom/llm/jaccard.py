"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Compute each text's digest and MinHash signature in one pass, and deduplicate identical texts.
2. Group texts that match in a signature band into the same LSH bucket.
3. In oversized buckets, compare each text with one pivot. By the triangle inequality, texts within
   half the maximum distance of the pivot form a clique, so their pairs need no verification.
4. Split buckets into tiles and apply Bayesian pruning to drop pairs that are very unlikely to
   match. A dense cluster that spans many buckets is tiled only once.
5. Fetch texts only for the remaining candidate pairs, and verify those pairs exactly.
6. Emit link counts and spanning trees from cliques and tiles. Their connected components are the
   near-duplicate clusters.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from geoloom.functions.expressions import columns
from geoloom.llm import buckets, minhash, tiles
from geoloom.llm.buckets import PART_TEXTS
from geoloom.llm.expressions import sanitise_utf8, with_struct_fields
from geoloom.llm.groups import salted_left_join
from geoloom.llm.minhash import SimilarityConfig
from geoloom.llm.tasks import map_text_batches
from geoloom.llm.text import from_bytes
from geoloom.operators.components import connected_components
from geoloom.operators.joins import broadcast_if_small, look_up
from geoloom.operators.ordering import find_skewed_keys, repartition_for_fanout
from geoloom.operators.versions import get_first_per_key
from geoloom.session import enable_skew_join
from geoloom.storage.scratch import materialize

_TEXT_DIGEST_SQL = "unhex(sha2(coalesce(text, ''), 256))"
_ROUNDING_TOLERANCE = 1e-9


def cluster_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    part_texts: int = PART_TEXTS,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``doc_id`` with ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their full shingle sets meets the
    threshold. ``n_links`` counts a document's matches, including exact duplicates, and ``class_id``
    is the smallest id in its connected component. Bucket sizes and match lists are not capped.

    Case and whitespace differences are ignored. A text shorter than a shingle counts as one
    shingle, so null, empty and blank texts are duplicates of each other. Rows with a null id are
    dropped. Rows that share an id are treated as one document, using the text with the greatest
    SHA-256. Other columns are ignored, and empty input gives an empty result.
    """
    enable_skew_join(documents.sparkSession)
    valid_docs = documents.filter("doc_id IS NOT NULL")
    rows = valid_docs.select(col("doc_id").cast("bigint"), sanitise_utf8("text"))
    sketches = materialize(_compute_sketches(rows, config))
    texts = sketches.groupBy("digest").agg(
        *columns(
            "min(doc_id) AS doc_id",
            "count(*) AS copies",
            "first(shingle_count) AS shingle_count",
            "first(signature) AS signature",
        )
    )
    texts = materialize(texts)

    fetch_texts = partial(_fetch_texts, rows, texts)
    shared_buckets = materialize(buckets.find_shared_buckets(texts, config, part_texts))
    pivots = materialize(buckets.select_pivots(shared_buckets.filter("is_crowded")))
    cliques = _find_cliques(pivots, fetch_texts, config)
    members = buckets.tile_members(
        shared_buckets, pivots, cliques.selectExpr("doc_id", "root AS clique")
    )
    members = members.join(texts.select("doc_id", "copies", "signature"), "doc_id")
    edges = cliques.unionByName(_verify_candidate_pairs(members, fetch_texts, config))
    clusters = (
        texts.join(_find_connected_components(materialize(edges)), "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(class_id, doc_id) AS class_id",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    assignments = salted_left_join(
        sketches.select("doc_id", "digest"), clusters, "digest", "doc_id"
    )
    return assignments.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all its columns.

    If several rows share that id, one is kept. Rows with a null id cannot be compared and are all
    kept.
    """
    ids_to_drop = (
        cluster_near_duplicates(documents, config)
        .filter("doc_id <> class_id")
        .select("doc_id")
    )
    ids_to_drop = materialize(ids_to_drop)
    deduplicated = documents.join(
        broadcast_if_small(ids_to_drop, ids_to_drop.count()), "doc_id", "left_anti"
    )
    duplicate_ids = find_skewed_keys(
        documents.filter("doc_id IS NOT NULL"), ["doc_id"], rows_per_task=1
    )
    if duplicate_ids is not None:
        rows = deduplicated.join(duplicate_ids, "doc_id", "left_semi").select(
            struct("*").alias("row")
        )
        order_by = ["sha2(coalesce(row.text, ''), 256) DESC", "xxhash64(string(row))"]
        first_per_id = get_first_per_key(rows, ["row.doc_id"], order_by).select("row.*")
        deduplicated = deduplicated.join(duplicate_ids, "doc_id", "left_anti").union(
            first_per_id
        )
    return deduplicated.to(documents.schema)


def _compute_sketches(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, bounds = minhash.hash_shingles(texts, config.shingle_words)
        signatures = minhash.compute_signatures(hashes, bounds, config).view(np.uint8)
        packed = from_bytes(
            signatures.ravel(), np.arange(len(texts) + 1) * signatures.shape[1]
        )
        fields = [np.diff(bounds), packed.cast(pa.binary())]
        return pa.StructArray.from_arrays(fields, ["shingle_count", "signature"])

    sketches = with_struct_fields(
        rows.withColumn("digest", expr(_TEXT_DIGEST_SQL)),
        map_text_batches(
            rows, sketch_batch, "shingle_count bigint, signature binary", "text"
        ),
    )
    max_by_digest = expr("max(struct(digest, shingle_count, signature)) AS sketch")
    return sketches.groupBy("doc_id").agg(max_by_digest).select("doc_id", "sketch.*")


def _find_cliques(
    pivots: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    config: SimilarityConfig,
) -> DataFrame:
    """Return each clique member with the clique's smallest id (``root``) and in-clique ``n_links``."""
    if pivots.isEmpty():
        return pivots.selectExpr("doc_id", "doc_id AS root", "0L AS n_links").limit(0)
    with_text = materialize(fetch_texts(pivots).join(pivots, "doc_id"))
    pivot_texts = with_text.selectExpr("doc_id AS pivot", "text AS pivot_text")
    pairs = salted_left_join(with_text, pivot_texts, "pivot", "doc_id")

    def compute_distances(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return pa.array(1 - minhash.jaccard(texts, other_texts, config.shingle_words))

    distance = map_text_batches(
        pairs, compute_distances, "double", "text", col("pivot_text")
    )
    is_near_pivot = distance < (1 - config.threshold) / 2 - _ROUNDING_TOLERANCE
    members = materialize(
        pairs.filter(is_near_pivot).select("doc_id", "copies", "pivot")
    )
    totals = members.groupBy("pivot").agg(
        *columns("min(doc_id) AS root", "sum(copies) AS total")
    )
    with_totals = look_up(members, totals, ["pivot"])
    return materialize(
        with_totals.selectExpr("doc_id", "root", "total - copies AS n_links")
    )


def _verify_candidate_pairs(
    members: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    config: SimilarityConfig,
) -> DataFrame:
    prune, verify = (
        partial(step, config) for step in (tiles.keep_hopeful, tiles.verify)
    )
    candidates = materialize(
        _repartition_by_tile(members).mapInArrow(prune, members.schema)
    )
    with_text = candidates.join(
        fetch_texts(candidates).select("doc_id", "text").hint("merge"), "doc_id"
    )
    return _repartition_by_tile(with_text).mapInArrow(
        verify, "doc_id bigint, root bigint, n_links bigint"
    )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    return repartition_for_fanout(members, tiles.TILE_KEY).sortWithinPartitions(
        *tiles.TILE_KEY, "part"
    )


def _fetch_texts(rows: DataFrame, texts: DataFrame, asking: DataFrame) -> DataFrame:
    """Look up ``text`` and ``copies`` for each distinct ``doc_id`` in ``asking``."""
    requested = texts.join(asking.select("doc_id").distinct(), "doc_id")
    requested = materialize(
        requested.selectExpr("doc_id AS wanted_id", "digest", "copies")
    )
    # Use startswith: an equality predicate would become a join key and force hashing every text.
    join_condition = expr(
        f"doc_id = wanted_id AND startswith({_TEXT_DIGEST_SQL}, digest)"
    )
    matched = rows.join(
        broadcast_if_small(requested, requested.count()), join_condition
    )
    return matched.select("doc_id", "text", "copies").dropDuplicates(["doc_id"])


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked text's ``class_id`` and its total ``n_links`` across all tiles."""
    link_counts = edges.groupBy("doc_id").agg(expr("sum(n_links) AS n_links"))
    components = connected_components(
        link_counts.selectExpr("0 AS graph", "doc_id AS node"),
        edges.selectExpr("0 AS graph", "doc_id AS a", "root AS b"),
    )
    clusters = components.selectExpr("node AS doc_id", "component_id AS class_id")
    return link_counts.join(clusters, "doc_id")
