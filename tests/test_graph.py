"""Tests for graph algorithms on worst-case topologies: long chains, cycles and hubs."""

import random
from itertools import pairwise

import numpy as np

from tests.support.compare import assert_rows
from tests.support.tables import frame
from tillbook.operators import graph, page_rank, search


def make_edge_endpoints(spark, node_type, edges):
    """Build input and output DataFrames from edges given as (input nodes, output nodes) pairs."""

    def make_endpoints(index: int):
        rows = [
            (edge_id, node)
            for edge_id, edge in enumerate(edges)
            for node in edge[index]
        ]
        return frame(spark, f"link int, node {node_type}", rows)

    return make_endpoints(0), make_endpoints(1)


def test_connected_components_of_long_chain_hub_and_isolated_node(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(400)]
    hub = [("hub", f"leaf{n}") for n in range(200)] * 2
    edges = frame(
        spark, "a string, b string", [*chain, *hub, ("", ""), ("x", "y"), ("y", "x")]
    )

    members: dict[str, list[str]] = {}
    for node, component in graph.connected_components(edges).collect():
        members.setdefault(component, []).append(node)

    result = {(min(nodes), len(nodes)) for nodes in members.values()}
    assert result == {("c000", 401), ("hub", 201), ("", 1), ("x", 2)}


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain = [(f"c{n}", f"c{n - 1}") for n in range(1, 71)]
    cycle = [(f"r{n}", f"r{(n + 1) % 8}") for n in range(8)]
    cyclic = [*cycle, ("tail", "r3"), ("tip", "tail"), ("a", "b"), ("b", "a")]
    assert_rows(
        graph.find_roots(frame(spark, "node string, target string", chain + cyclic)),
        [(f"c{n}", "c0", n) for n in range(1, 71)]
        + [(node, None, None) for node, _ in cyclic],
    )


def test_search_follows_edge_direction_and_breaks_ties_by_smallest_origin(spark):
    edges = [("ab", "cd"), ("d", "ea"), ("e", "f"), ("f", "gd"), ("z", "a"), ("b", "h")]
    origins = frame(spark, "node string", [("a",), ("b",), ("b",)])
    assert_rows(
        search.find_nearest_origins(
            origins, *make_edge_endpoints(spark, "string", edges)
        ),
        zip("abcdhefg", (0, 0, 1, 1, 1, 2, 3, 4), "abaabaaa"),
    )


def test_search_on_deep_graph_matches_reference_bfs(spark, monkeypatch):
    monkeypatch.setattr(search, "_BREADTH_FIRST_HOPS", 1)

    def make_chain(*nodes: str):
        return [([payer], [payee]) for payer, payee in pairwise(nodes)]

    def make_nodes(prefix: str, count: int):
        return [f"{prefix}:{n}" for n in range(count)]

    edges = make_chain(
        "a", *make_nodes("long", 1500), "meet", *make_nodes("tail", 300), "a"
    )
    edges += make_chain("b", *make_nodes("short", 40), "fork") + make_chain(
        "a", *make_nodes("tied", 40), "fork"
    )
    edges += [
        (["fork", "unreached"], ["meet", ""]),
        *make_chain("x", "y", "z", "x", "meet"),
    ]

    expected, frontier, hops = {}, {"a": "a", "b": "b"}, 0
    while frontier:
        expected |= {node: (node, hops, origin) for node, origin in frontier.items()}
        candidates = [
            (frontier[u], v)
            for ins, outs in edges
            for u in ins
            if u in frontier
            for v in outs
        ]
        frontier = {
            v: origin
            for origin, v in sorted(candidates, reverse=True)
            if v not in expected
        }
        hops += 1

    origins = frame(spark, "node string", [("a",), ("b",)])
    result = search.find_nearest_origins(
        origins, *make_edge_endpoints(spark, "string", edges)
    )
    assert_rows(result, expected.values())


def test_page_rank_matches_dense_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(page_rank, "_EDGES_PER_SLICE", 4)
    rng, size = random.Random(5), 40
    edges = [(rng.sample(range(20), 2), rng.sample(range(20), 2)) for _ in range(15)]
    edges += [([0], range(1, 25))]
    edges += [(range(25, 30), range(30, 36)), (range(36, 40), range(36, 40))] * 2

    adjacency = np.zeros((size, size))
    for payers, payees in edges:
        adjacency[np.ix_(payers, payees)] = 1
    np.fill_diagonal(adjacency, 0)
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / size
    )
    scores = np.full(size, 1 / size)
    for _ in range(3):
        scores = 0.15 / size + 0.85 * scores @ transition_matrix

    edges += [([90], [90]), ([91], []), ([], [92])]
    assert_rows(
        page_rank.page_rank(*make_edge_endpoints(spark, "int", edges), passes=3),
        [
            (n, int(adjacency[:, n].sum()), int(adjacency[n].sum()), float(scores[n]))
            for n in range(size)
        ],
    )


def test_page_rank_does_not_expand_hyperedge_into_ten_billion_pairs(spark):
    def make_endpoints(start: int):
        return spark.range(start, start + 100_000).selectExpr("0 AS link", "id AS node")

    ranks = page_rank.page_rank(make_endpoints(0), make_endpoints(100_000), passes=1)
    assert_rows(
        ranks.groupBy("in_degree", "out_degree").sum("score"),
        [(0, 100_000, 0.2875), (100_000, 0, 0.7125)],
    )
