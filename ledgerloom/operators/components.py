"""Connected and strongly connected components of graphs given as `src`, `dst` rows.

Every iteration is staged to shared storage, which truncates lineage and lets a job survive
executor loss. Iterations run until convergence; there is no limit on path length.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.operators import graph_kernels
from ledgerloom.operators.frames import broadcast_if_small, summarise, union_all
from ledgerloom.operators.skew import skew_join
from ledgerloom.sources.scratch import Staged, observe

EDGES_PER_TASK = 1_000_000
# Edges a Python worker holds at once. An executor has several workers; each keeps its peak memory.
MAX_PYTHON_EDGES = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = MAX_PYTHON_EDGES
) -> DataFrame:
    """Return each `node` with its `component`, identified by a member node. Direction is ignored.

    In each iteration, every task contracts its local components to single roots. A node with
    several roots links them, and those links form the next, smaller graph. Random roots shrink it
    by a constant factor, so long chains take logarithmically many iterations. The result doesn't
    depend on partitioning, so a high-degree node's edges may be split over any number of tasks.
    """
    iterations = []
    for seed in count():
        # Sorting keeps a node's neighbours together and makes roots deterministic on task retry.
        local_roots = edges.sortWithinPartitions("src", "dst").mapInArrow(
            partial(graph_kernels.find_local_roots, seed=seed, limit=edges_per_task),
            "node bigint, root bigint",
        )
        assignments = Staged(
            local_roots.selectExpr(
                "*", "min(root) OVER (PARTITION BY node) AS component"
            ),
            links="count_if(root != component)",
        )
        iterations.append(assignments)
        if not assignments.figures["links"]:
            break
        edges = (
            assignments.rows.filter("root != component")
            .selectExpr("stack(2, root, component, component, root) AS (src, dst)")
            .distinct()
            .hint("rebalance", "src")
        )
    return _propagate_components(iterations)


def _propagate_components(iterations: list[Staged]) -> DataFrame:
    """Propagate component IDs from the last iteration back to the nodes of the first."""
    resolved = None
    for assignments in reversed(iterations):
        components = assignments.rows.filter("root = component")
        if resolved:
            root_mapping = resolved.rows.selectExpr(
                "node AS root", "component AS final"
            )
            components = components.join(root_mapping, "root", "left").selectExpr(
                "node", "coalesce(final, root) AS component"
            )
        resolved = Staged(
            components.select("node", "component").distinct(), replaces=resolved
        )
        assignments.discard()
    return resolved.rows


def solve_each_graph(
    edges: DataFrame,
    local_solver: Callable[[pa.Table], pa.Table],
    distributed_solver: Callable[[DataFrame], DataFrame],
    schema: str,
    small_graph_edges: int,
) -> DataFrame:
    """Solve each graph identified by the `graph` column, choosing a solver by edge count.

    Graphs with at most `small_graph_edges` edges are hashed into buckets, and `local_solver` gets
    one bucket at a time. All larger graphs go to `distributed_solver`, which runs on the cluster.
    """
    edge_counts, observation = observe(
        summarise(edges, ["graph"], "count(*) AS edges"),
        small_edges=f"coalesce(sum(IF(edges > {small_graph_edges}, 0, edges)), 0)",
    )
    staged_large = Staged(
        edge_counts.filter(f"edges > {small_graph_edges}"), graphs="count(*)"
    )
    large_graphs = broadcast_if_small(staged_large.rows, staged_large.figures["graphs"])
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        parallelism, math.ceil(observation.get["small_edges"] / MAX_PYTHON_EDGES)
    )
    local_results = (
        edges.join(large_graphs, "graph", "left_anti")
        .selectExpr("*", f"pmod(xxhash64(graph), {num_buckets}) AS bundle")
        .groupBy("bundle")
        .applyInArrow(local_solver, schema)
    )
    if not staged_large.figures["graphs"]:
        return local_results
    return local_results.unionByName(
        distributed_solver(edges.join(large_graphs, "graph", "left_semi"))
    )


def find_cyclic_components(
    edges: DataFrame, small_graph_edges: int = 200_000
) -> DataFrame:
    """Find strongly connected components of two or more nodes, as `graph`, `node`, `component`.

    Rows with different `graph` values, which mustn't contain `|`, are separate graphs.
    """
    non_loop_edges = edges.filter("src != dst")
    # Most graphs are a single, possibly duplicated edge. They are acyclic, so drop them in the JVM.
    graph_flags = summarise(
        non_loop_edges,
        ["graph"],
        "min(src) != max(src) AND min(dst) != max(dst) AS vary",
    )
    return solve_each_graph(
        Staged(
            non_loop_edges.join(graph_flags.filter("vary"), "graph", "left_semi")
        ).rows,
        graph_kernels.find_local_cyclic_components,
        partial(_find_cycles_by_joins, small_graph_edges=small_graph_edges),
        "graph string, node bigint, component bigint",
        small_graph_edges,
    )


def _find_cycles_by_joins(edges: DataFrame, small_graph_edges: int) -> DataFrame:
    """Find strongly connected components by forward and backward label propagation.

    A node with the same label in both directions is in that label's component. Nodes with
    different label pairs can't share a component, so the rest is split and solved recursively.
    """
    distinct_edges = Staged(edges.distinct())
    endpoints = distinct_edges.rows.selectExpr(
        "graph", "stack(2, src, true, dst, false) AS (node, leaves)"
    )
    nodes = summarise(
        endpoints, ["graph", "node AS src"], "min(leaves) != max(leaves) AS in_and_out"
    )
    internal_nodes = Staged(nodes.filter("in_and_out")).rows
    bidirectional_edges = Staged(
        distinct_edges.rows.join(internal_nodes, ["graph", "src"], "left_semi")
        .join(
            internal_nodes.withColumnRenamed("src", "dst"),
            ["graph", "dst"],
            "left_semi",
        )
        .selectExpr(
            "graph", "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
        ),
        replaces=distinct_edges,
    ).rows
    labels = Staged(
        summarise(
            _propagate_upstream_labels(bidirectional_edges, ["graph", "forward"]),
            ["graph", "node"],
            "max(IF(forward, label, NULL)) AS up",
            "max(IF(forward, NULL, label)) AS down",
        )
    ).rows
    components = labels.filter("up = down AND node != up").selectExpr(
        "graph", "explode(array(node, up)) AS node", "up AS component"
    )
    unresolved = labels.filter("up != down")
    remaining_edges = Staged(
        bidirectional_edges.filter("forward")
        .join(unresolved.withColumnRenamed("node", "src"), ["graph", "src"])
        .join(
            unresolved.withColumnRenamed("node", "dst"), ["graph", "dst", "up", "down"]
        )
        .selectExpr("concat_ws('|', graph, up, down) AS graph", "src", "dst")
    ).rows
    subgraph_components = find_cyclic_components(
        remaining_edges, small_graph_edges
    ).selectExpr("substring_index(graph, '|', 1) AS graph", "node", "component")
    return components.distinct().unionByName(subgraph_components)


def _propagate_upstream_labels(edges: DataFrame, graph_key: list[str]) -> DataFrame:
    """Set each node's `label` to the lowest-hash node that reaches it within its graph.

    A node also adopts its label's own label (pointer jumping), to converge faster on long chains.
    """
    source_key = [*graph_key, "src"]
    min_label = "min_by(label, xxhash64(label))"
    nodes = edges.selectExpr(*graph_key, "explode(array(src, dst)) AS node").distinct()
    state = Staged(
        nodes.selectExpr("*", "node AS label", "true AS changed"), changes="count(*)"
    )
    while state.figures["changes"]:
        labels = state.rows
        messages = labels.selectExpr(*graph_key, "node AS src", "label", "changed")
        shortcuts = labels.selectExpr(
            *graph_key, "label AS src", "node AS dst", "label AS old"
        )
        new_labels = summarise(
            union_all(
                [
                    edges.join(messages.filter("changed"), source_key),
                    shortcuts.join(messages, source_key),
                ]
            ),
            [*graph_key, "dst AS node"],
            f"{min_label} AS label",
            f"{min_label} != max(old) AS changed",
        )
        state = Staged(new_labels, replaces=state, changes="count_if(changed)")
    return state.rows


def with_min_node_and_size(components: DataFrame) -> DataFrame:
    """Add each component's smallest node as `least_node`, and its number of nodes as `size`."""
    key_columns = [column for column in components.columns if column != "node"]
    keyed = components.selectExpr("*", f"struct({', '.join(key_columns)}) AS key")
    sizes = Staged(
        summarise(keyed, ["key"], "min(node) AS least_node", "count(*) AS size")
    ).rows
    return skew_join(
        keyed, sizes.selectExpr("*", "size AS nodes"), "key", "nodes"
    ).drop("key")
