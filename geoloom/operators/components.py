"""Connected components of many independent graphs, any of which may be very large."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from geoloom.functions.expressions import columns
from geoloom.operators.joins import look_up
from geoloom.storage.scratch import materialize

# Maximum number of edges for a graph to be processed in memory by a single task.
EDGES_PER_TASK = 1_000_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label ``nodes (graph, node)`` by component, given undirected ``edges (graph, a, b)``.

    Adds ``component_id`` (the component's smallest node) and ``component_size``.

    Graphs with at most ``edges_per_task`` edges are solved in a single task. Larger graphs are
    first reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Each iteration removes a constant fraction of the nodes, so the
    iteration count is logarithmic in graph size and independent of graph diameter.
    """
    labels = nodes.selectExpr("graph", "node", "node AS label")
    edges = materialize(_deduplicate_edges(edges))
    for iteration in count():
        large_graphs = (
            edges.groupBy("graph")
            .count()
            .filter(f"count > {edges_per_task}")
            .select("graph")
        )
        if large_graphs.isEmpty():
            break
        merges = materialize(
            _choose_merges(edges.join(large_graphs, "graph", "left_semi"), iteration)
        )
        edges = materialize(
            _deduplicate_edges(_relabel(_relabel(edges, "a", merges), "b", merges))
        )
        labels = materialize(_relabel(labels, "label", merges))

    merge_schema = edges.selectExpr("graph", "a AS source", "b AS target").schema
    merges = edges.groupBy("graph").applyInArrow(
        _find_components_in_memory, merge_schema
    )
    labels = materialize(_relabel(labels, "label", merges))
    components = labels.groupBy("graph", "label").agg(
        *columns("min(node) AS component_id", "count(*) AS component_size")
    )
    return look_up(labels, components, ["graph", "label"]).drop("label")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    undirected = edges.filter("a <> b").selectExpr(
        "graph", "least(a, b) a", "greatest(a, b) b"
    )
    return undirected.distinct()


def _choose_merges(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node with the lowest per-iteration hash: itself or a neighbour."""
    rank_a, rank_b, target_rank = (
        f"xxhash64({iteration}, {node})" for node in ("a", "b", "target")
    )
    candidates = edges.selectExpr(
        "graph",
        "explode(array(a, b)) AS source",
        f"if({rank_a} <= {rank_b}, a, b) AS target",
    )
    return candidates.groupBy("graph", "source").agg(
        expr(f"min_by(target, {target_rank}) AS target")
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = look_up(df, merges.withColumnRenamed("source", column), ["graph", column])
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def _find_components_in_memory(edges: pa.Table) -> pa.Table:
    """Run vectorised union-find on one graph, alternating root unions and path compression."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    root = np.arange(len(endpoints.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table(
        {
            "graph": pa.repeat(edges["graph"][0], len(root)),
            "source": endpoints.dictionary,
            "target": endpoints.dictionary.take(root),
        }
    )
