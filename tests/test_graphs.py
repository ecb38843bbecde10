"""Test graph operators against matrix methods, with sizes that force the distributed code paths."""

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.analytics.flows import trace_unknown_funds
from ledgerloom.operators.components import (
    connected_components,
    find_cyclic_components,
    solve_each_graph,
)
from ledgerloom.operators.graph_kernels import find_local_roots
from ledgerloom.operators.propagation import find_earliest_arrivals, page_rank
from ledgerloom.queries.analytics import account_flow_rank
from ledgerloom.tables import POSTINGS
from tests.support import to_multiset, make_df, jan, run_sql, override_spark_conf

EDGE_SCHEMA = "src bigint, dst bigint"


def make_random_edges(
    seed: int, node_count: int, edge_count: int, first: int = 0
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (first + rng.randrange(node_count), first + rng.randrange(node_count))
        for _ in range(edge_count)
    ]


def make_path_edges(first: int, last: int) -> list[tuple]:
    return [(node, node + 1) for node in range(first, last)]


def build_adjacency_matrix(edges) -> tuple[np.ndarray, np.ndarray]:
    nodes, node_indices = np.unique(np.array(edges), return_inverse=True)
    matrix = np.zeros((len(nodes), len(nodes)))
    np.add.at(matrix, tuple(node_indices.reshape(-1, 2).T), 1)
    return nodes, matrix


def compute_reference_sccs(edges) -> set[frozenset]:
    nodes, reachability = build_adjacency_matrix(edges)
    np.fill_diagonal(reachability, 1)
    for _ in range(len(nodes).bit_length()):
        reachability = np.minimum(reachability @ reachability, 1)
    return {frozenset(nodes[row > 0].tolist()) for row in reachability * reachability.T}


def groups(components_df) -> set[frozenset]:
    nodes_by_component = defaultdict(list)
    for row in components_df.collect():
        nodes_by_component[row.component].append(row.node)
    assert all(len(nodes) == len(set(nodes)) for nodes in nodes_by_component.values())
    return set(map(frozenset, nodes_by_component.values()))


def compute_exact_page_rank(edges) -> dict:
    nodes, adjacency = build_adjacency_matrix(edges)
    np.fill_diagonal(adjacency, 0)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions, np.full(len(nodes), 0.15 / len(nodes))
    )
    return dict(zip(nodes.tolist(), scores, strict=True))


def test_connected_components_with_long_paths_hubs_and_isolated_nodes(spark):
    hub_edges = [(-1, leaf) for leaf in range(-300, -1)]
    edges = (
        make_path_edges(1000, 1500)
        + make_random_edges(1, 300, 170)
        + hub_edges
        + [(2**63 - 1, 2**63 - 1)]
    )
    random.Random(2).shuffle(edges)
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = groups(
            connected_components(make_df(spark, EDGE_SCHEMA, edges), edges_per_task=50)
        )
    assert actual == compute_reference_sccs(edges + [(dst, src) for src, dst in edges])


@pytest.mark.parametrize("small_graph_edges", [10**6, 5], ids=["in tasks", "by joins"])
def test_finds_cyclic_components_per_graph(spark, small_graph_edges):
    chained_cycles = make_path_edges(100, 140) + [
        (130, 100),
        (140, 135),
        (99, 100),
        (101, 101),
    ]
    graphs = {
        "large": make_random_edges(4, 40, 55) + chained_cycles * 2,
        "a": [(1, 2), (2, 1)],
        "b": [(2, 1)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    components_df = find_cyclic_components(
        make_df(spark, f"graph string, {EDGE_SCHEMA}", rows), small_graph_edges
    )
    for name, edges in graphs.items():
        expected = {nodes for nodes in compute_reference_sccs(edges) if len(nodes) > 1}
        assert groups(components_df.filter(components_df.graph == name)) == expected


@pytest.mark.parametrize("batches", [10, 60])
def test_task_memory_is_bounded_regardless_of_edge_count(batches):
    rng, max_edges = np.random.default_rng(3), 100_000
    edge_batches = [
        pa.record_batch(
            {
                column: rng.integers(0, max_edges, max_edges // 10)
                for column in ("src", "dst")
            }
        )
        for _ in range(batches)
    ]
    tracemalloc.start()
    try:
        output_batch_count = sum(
            1 for _ in find_local_roots(iter(edge_batches), 0, max_edges)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert output_batch_count == batches // 10
    assert peak_bytes < 80 * max_edges


def test_batch_size_is_bounded_regardless_of_small_graph_count(spark):
    edge_count = 400_000 * spark.sparkContext.defaultParallelism
    edges_df = spark.range(edge_count).selectExpr("id DIV 10 AS graph")
    batch_sizes_df = solve_each_graph(
        edges_df, lambda batch: pa.table({"n": [len(batch)]}), None, "n long", 10
    )
    batch_sizes = [row.n for row in batch_sizes_df.collect()]
    assert sum(batch_sizes) == edge_count and max(batch_sizes) < 220_000


def test_page_rank_with_sharded_hub_and_small_disconnected_components(spark):
    hub_edges = [(0, node) for node in range(1, 60)] + [
        (node, 0) for node in range(1, 50)
    ] * 2
    edges = (
        hub_edges
        + make_random_edges(6, 50, 200)
        + make_path_edges(100, 124)
        + [(124, 110), (500, 500)]
    )
    scores_df = page_rank(
        make_df(spark, EDGE_SCHEMA, edges), small_graph_edges=30, edges_per_shard=10
    )
    assert dict(scores_df.collect()) == pytest.approx(
        compute_exact_page_rank(edges), rel=1e-3
    )


def test_page_rank_converges_on_long_paths(spark):
    edges = (
        [(leaf, 0) for leaf in range(-200, 0)]
        + make_path_edges(0, 27)
        + make_path_edges(100, 103)
        + [(103, 101)]
    )
    scores_df = page_rank(make_df(spark, EDGE_SCHEMA, edges), small_graph_edges=0)
    assert dict(scores_df.collect()) == pytest.approx(
        compute_exact_page_rank(edges), rel=1e-3
    )


def test_account_flow_rank_matches_exact_page_rank(spark, data_root):
    folder = data_root / "sf0.01"
    edges = to_multiset(
        run_sql(folder, "SELECT debet_account_rk, credit_account_rk FROM ft_posting_f")
    )
    scores = dict(account_flow_rank(spark, str(folder)).collect())
    assert scores == pytest.approx(
        compute_exact_page_rank(list(edges.elements())), rel=1e-3
    )


def test_earliest_arrival_path_can_differ_from_shortest_path(spark):
    slow_direct_path = [(0, 3, jan(20))]
    fast_indirect_path = [(0, 1, jan(2)), (1, 2, jan(2)), (2, 3, jan(5))]
    downstream_edges = [(3, 4, jan(10)), (3, 5, jan(4)), (4, 0, jan(11))]
    edges_df = make_df(
        spark,
        f"{EDGE_SCHEMA}, day date",
        slow_direct_path + fast_indirect_path + downstream_edges,
    )
    assert to_multiset(
        find_earliest_arrivals(edges_df, make_df(spark, "node bigint", [(0,)]))
    ) == to_multiset([(1, jan(2), 1), (2, jan(2), 2), (3, jan(5), 1), (4, jan(10), 4)])


@pytest.mark.parametrize(("edges_per_shard", "length"), [(10**6, 40), (3, 8)])
def test_earliest_arrivals_match_temporal_bfs(spark, edges_per_shard, length):
    rng = random.Random(9)
    edges = [
        (*edge, jan(rng.randint(1, 12)))
        for edge in make_random_edges(9, 60, 300, first=-59)
    ]
    edges += [(*edge, jan(20)) for edge in make_path_edges(0, length)]
    expected, visited, frontier, hops = {}, set(), {(0, jan(1))}, 0
    while frontier:
        hops, visited = hops + 1, visited | frontier
        frontier = {
            (dst, day)
            for node, arrival_day in frontier
            for src, dst, day in edges
            if src == node and day >= arrival_day and (dst, day) not in visited
        }
        for node, day in frontier:
            first_day, min_hops = expected.get(node, (day, hops))
            expected[node] = min(first_day, day), min_hops

    sources_df = make_df(spark, "node bigint", [(0,)])
    arrivals_df = find_earliest_arrivals(
        make_df(spark, f"{EDGE_SCHEMA}, day date", edges), sources_df, edges_per_shard
    )
    assert to_multiset(arrivals_df) == to_multiset(
        (node, *arrival) for node, arrival in expected.items() if node != 0
    )


def test_receive_only_unknown_account_is_treated_as_source(spark):
    postings_df = make_df(
        spark, POSTINGS, [(jan(1), 1, 90, 5, 5), (jan(2), 91, 1, 5, 5)]
    )
    known_accounts_df = make_df(spark, "account_rk bigint", [(1,)])
    assert to_multiset(
        trace_unknown_funds(postings_df, known_accounts_df)
    ) == to_multiset([(1, jan(1), 1)])
