"""Tests for connected components against a reference breadth-first search."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from geoloom.operators.components import connected_components
from tests.building import make_df, collect_sorted_tuples

NODE_NAMES = [f"n{i}" for i in range(300)]


def search(nodes, edges) -> list[tuple]:
    neighbours = defaultdict(set)
    for graph, a, b in edges:
        neighbours[graph, a].add(b)
        neighbours[graph, b].add(a)
    labelled_nodes = []
    for graph, node in nodes:
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour
                for current in frontier
                for neighbour in neighbours[graph, current]
            } - visited
        labelled_nodes.append((graph, node, min(visited), len(visited)))
    return sorted(labelled_nodes)


@pytest.mark.parametrize("edges_per_task", [60, 1000])
def test_components_match_bfs_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(7)
    edges = [(1, a, b) for a, b in pairwise(NODE_NAMES)]
    edges += [(2, NODE_NAMES[150], neighbour) for neighbour in NODE_NAMES[100:200]]
    edges += [(3, rng.choice(NODE_NAMES), rng.choice(NODE_NAMES)) for _ in range(170)]
    edges += [(4, "n1", "n2"), (4, "n2", "n1"), (4, "n3", "n3")]
    nodes = [(graph, name) for graph in range(1, 6) for name in NODE_NAMES]
    components_df = connected_components(
        make_df(spark, nodes, "graph bigint, node string"),
        make_df(spark, edges, "graph bigint, a string, b string"),
        edges_per_task,
    )
    assert collect_sorted_tuples(components_df) == search(nodes, edges)
