"""Nearest neighbour search by inner product, using one vantage-point tree per shard."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, col, expr

from geoloom.llm.arrays import ranges
from geoloom.llm.regions import Regions, assign_shards
from geoloom.llm.vantage_tree import VantageTree
from geoloom.operators.joins import broadcast_if_small
from geoloom.operators.ordering import repartition_for_fanout
from geoloom.session import limit_arrow_batch_size
from geoloom.storage.scratch import materialize

_CELL = ("dimensions", "shard", "block")
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Number of queries per batched tree traversal.
_QUERIES_PER_STEP = 2_048


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    factor: float = 1.0,
    leaf_size: int = 128,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a one-based ``rank``,
    ``vec_id`` and ``score``, computed in double precision. Ties go to the smaller ``vec_id``.

    The search is exact with the default ``factor`` of 1. Larger values prune more of each tree.

    Vectors are partitioned into shards of about ``shard_rows``; see :mod:`geoloom.llm.regions`. A
    query probes its nearest shard first, then only those that could still match its k-th best
    score. Most shards are pruned for clustered vectors, and none for isotropic high-dimensional
    ones. Each task searches one shard for a block of up to about ``block_rows`` of its queries.

    Rows are dropped if the id is null, or the vector is null, empty, zero or contains a null or
    non-finite value. Ids are deduplicated by keeping the greatest vector. Vectors of different
    dimensions are never compared. Other columns are ignored, and empty input gives empty output.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    if vectors.isEmpty():
        return _select_top_k(
            vectors.selectExpr("vec_id AS query_id", "vec_id", "0D AS score"), k
        )
    limit_arrow_batch_size(vectors.sparkSession)
    sharded, regions = assign_shards(vectors, shard_rows)

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return _FOUND.empty_table()
        tree = VantageTree(
            *_drop_excess_duplicates(*_to_ids_and_matrix(shard), k), leaf_size
        )
        results = []
        for start in range(0, len(query_block), _QUERIES_PER_STEP):
            query_ids, query_vectors = _to_ids_and_matrix(
                query_block.slice(start, _QUERIES_PER_STEP)
            )
            found = tree.search(query_ids, query_vectors, k, factor)
            results.append([query_ids[found.queries], found.ids, found.scores])
        return pa.concat_tables(pa.table(result, schema=_FOUND) for result in results)

    def find_nearest_shard(embeddings: pa.Array) -> pa.Array:
        return regions.nearest_shard(embeddings)

    visits = queries.withColumn(
        "shard", arrow_udf(find_nearest_shard, "bigint")("embedding")
    )
    visits = materialize(visits)
    probe_shards = partial(_search_shards, sharded, regions.shards, block_rows, search)
    initial_results = materialize(probe_shards(visits))
    return _select_top_k(
        initial_results.union(
            probe_shards(further_visits(visits, initial_results, regions, k))
        ),
        k,
    )


def further_visits(
    visits: DataFrame, found: DataFrame, regions: Regions, k: int
) -> DataFrame:
    """Return one row per query and unprobed ``shard`` that could improve on the ``found`` results."""

    def find_candidate_shards(embeddings: pa.Array, min_scores: pa.Array) -> pa.Array:
        return regions.hopeful_shards(embeddings, min_scores)

    min_score = expr(f"if(count(*) >= {k}, min(score), NULL) AS to_beat")
    thresholds = found.groupBy(col("query_id").alias("vec_id")).agg(min_score)
    shards = arrow_udf(find_candidate_shards, "array<bigint>")("embedding", "to_beat")
    routes = visits.join(thresholds, "vec_id", "left").withColumn("shards", shards)
    remaining_shards = "explode(array_remove(shards, shard)) AS shard"
    return materialize(routes).selectExpr("vec_id", "embedding", remaining_shards)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``found``, or 1 if ``exact`` is empty."""
    hits = found.selectExpr("query_id", "vec_id", "1 AS hit")
    matched = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return matched.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[
        0
    ]


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return found.selectExpr("query_id", rank, "vec_id", "score").filter(f"rank <= {k}")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        rows.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
        )
        .groupBy("vec_id")
        .agg(expr("max(embedding) AS embedding"))
    )


def _search_shards(
    vectors: DataFrame,
    shards: int,
    block_rows: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    visits: DataFrame,
) -> DataFrame:
    """Search each shard for the queries routed to it. Shards with no queries are not shuffled.

    A shard is replicated for every query block, so blocks are only split further to use idle cores.
    """
    cores_per_shard = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / shards
    )
    target_blocks = f"greatest(count / {block_rows}, least({cores_per_shard}, count / {_QUERIES_PER_STEP}))"
    block_counts = (
        visits.groupBy("shard")
        .count()
        .selectExpr("shard", f"ceil({target_blocks}) AS blocks")
    )
    block_counts = broadcast_if_small(materialize(block_counts), shards)

    def group_by_cell(rows: DataFrame, block_expr: str) -> GroupedData:
        assigned = rows.join(block_counts, "shard").selectExpr(
            "vec_id",
            "embedding",
            "size(embedding) AS dimensions",
            "shard",
            f"{block_expr} AS block",
        )
        return repartition_for_fanout(assigned, _CELL).groupBy(*_CELL)

    shard_replicas = group_by_cell(vectors, "explode(sequence(0, blocks - 1))")
    cogrouped = shard_replicas.cogroup(
        group_by_cell(visits, "pmod(xxhash64(vec_id), blocks)")
    )
    return cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    values = rows["embedding"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    return rows["vec_id"].to_numpy(), values.reshape(len(rows), -1)


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first ``k + 1`` copies of each vector. Copies tie, so later ones never rank in the top k."""
    as_bytes = vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
    _, group_ids, counts = np.unique(as_bytes, return_inverse=True, return_counts=True)
    keep_indices = np.sort(
        np.argsort(group_ids, kind="stable")[ranges(np.zeros_like(counts), counts) <= k]
    )
    return ids[keep_indices], vectors[keep_indices]
