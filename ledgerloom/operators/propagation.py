"""Iterative propagation over directed graphs: earliest arrival dates and PageRank."""

import math
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import (
    EDGES_PER_TASK,
    connected_components,
    solve_each_graph,
)
from ledgerloom.operators.frames import broadcast_if_small, summarise
from ledgerloom.operators.graph_kernels import compute_unscaled_ranks
from ledgerloom.sources.scratch import Staged

# Sentinel arrival day for source nodes, earlier than any real date.
_MIN_DAY = -(10**9)
_HOPS_PER_PASS = 4

_ITERATIONS_PER_PASS = 5
_RESCALED_PASSES = 4


def find_earliest_arrivals(
    edges: DataFrame, sources: DataFrame, edges_per_shard: int = EDGES_PER_TASK
) -> DataFrame:
    """Traverse edges (`src`, `dst`, `day`) in chronological order from each `node` in `sources`.

    Returns each reachable non-source node with its earliest arrival (`first_day`) and minimum hop
    count (`min_hops`) over all such paths. After hop k, a node's day is the earliest within k hops.

    Edges are partitioned once and persisted, with high-degree nodes (hubs) split across shards.
    Each hop matches them against the frontier only: nodes whose arrival day just improved.
    """
    grouped_edges = Staged(
        summarise(edges, ["src", "dst"], "collect_set(unix_date(day)) AS days")
    )
    shard_counts = summarise(
        grouped_edges.rows,
        ["src"],
        f"int(ceil(count(*) / {edges_per_shard})) AS shards",
    )
    hubs = Staged(shard_counts.filter("shards > 1"), nodes="count(*)")
    join_keys = ["src"]
    hub_shards = None
    partitioned_edges = grouped_edges.rows
    if hubs.figures["nodes"]:
        join_keys = ["src", "shard"]
        hub_shards = broadcast_if_small(hubs.rows, hubs.figures["nodes"])
        partitioned_edges = partitioned_edges.join(
            hub_shards, "src", "left"
        ).selectExpr(
            "src", "dst", "days", "pmod(hash(dst), coalesce(shards, 1)) AS shard"
        )
    partitioned_edges = (
        partitioned_edges.repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    initial_frontier = sources.selectExpr(
        "node AS src", f"{_MIN_DAY} AS first_day", "0 AS min_hops", "true AS improved"
    )
    try:
        state, hop_counter = Staged(initial_frontier, improved="count(*)"), count(1)
        while state.figures["improved"]:
            reached = state.rows
            for hop in islice(hop_counter, _HOPS_PER_PASS):
                reached = _propagate_one_hop(
                    _replicate_across_shards(reached, hub_shards),
                    partitioned_edges,
                    join_keys,
                    hop,
                )
            state = Staged(reached, replaces=state, improved="count_if(improved)")
    finally:
        partitioned_edges.unpersist()
        grouped_edges.discard()
        hubs.discard()
    return state.rows.filter("min_hops > 0").selectExpr(
        "src AS node", "date_from_unix_date(first_day) AS first_day", "min_hops"
    )


def _replicate_across_shards(
    reached: DataFrame, hub_shards: DataFrame | None
) -> DataFrame:
    if hub_shards is None:
        return reached
    return reached.join(hub_shards, "src", "left").selectExpr(
        *reached.columns, "explode(sequence(0, coalesce(shards, 1) - 1)) AS shard"
    )


def _propagate_one_hop(
    reached: DataFrame, edges: DataFrame, join_keys: list[str], hop: int
) -> DataFrame:
    """Propagate arrival days one hop and keep the earliest per node, scanning `reached` once."""
    join_condition = " AND ".join(
        f"reached.{column} = links.{column}" for column in join_keys
    )
    joined = reached.alias("reached").join(
        edges.alias("links").hint("merge"),
        F.expr(f"improved AND {join_condition}"),
        "left",
    )
    candidates = joined.selectExpr(
        "stack(2, reached.src, first_day, min_hops, first_day,"
        f" dst, array_min(filter(days, day -> day >= first_day)), {hop}, NULL"
        ") AS (src, day, hops, known_day)"
    )
    return summarise(
        candidates.filter("day IS NOT NULL"),
        ["src"],
        "min(day) AS first_day",
        "min(hops) AS min_hops",
        "min(day) IS DISTINCT FROM min(known_day) AS improved",
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    small_graph_edges: int = 10_000,
    edges_per_shard: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` to within the relative error `tolerance`.

    Duplicate (`src`, `dst`) rows count as parallel edges. A self-loop adds its node to the graph
    but carries no weight.

    Dangling nodes distribute their score uniformly. That term is the same for every node, so it is
    omitted and recovered by normalising the scores to sum to 1, which makes components independent.
    Small closed components converge slowest, so they are solved within tasks to avoid delaying the
    large ones.
    """
    edge_counts = Staged(summarise(edges, ["src", "dst"], "count(*) AS links")).rows
    components = connected_components(edge_counts).selectExpr(
        "node AS src", "component AS graph"
    )
    unscaled_scores = Staged(
        solve_each_graph(
            edge_counts.join(components, "src"),
            lambda subgraph: compute_unscaled_ranks(subgraph, damping),
            lambda subgraph: _compute_ranks_with_joins(
                subgraph, damping, tolerance, edges_per_shard
            ),
            "node bigint, score double",
            small_graph_edges,
        ),
        total="coalesce(sum(score), 1)",
    )
    return unscaled_scores.rows.selectExpr(
        "node", f"score / {unscaled_scores.figures['total']!r}D AS score"
    )


def _compute_ranks_with_joins(
    edge_counts: DataFrame, damping: float, tolerance: float, edges_per_shard: int
) -> DataFrame:
    """Compute unscaled scores iteratively until the error bound is within `tolerance`."""
    edges = Staged(
        _build_weighted_edges(edge_counts, edges_per_shard),
        nodes="count_if(src = dst)",
        shards="max(shards)",
    )
    num_nodes = edges.figures["nodes"]
    has_hubs = edges.figures["shards"] > 1
    base_score = 1 - damping
    # The last iteration's relative change bounds that of every later one. After this many
    # iterations, damping has decayed even the graph's total score, which bounds the remaining error.
    decay_iterations = (
        math.log(num_nodes / base_score) / -math.log(damping) + 1 / base_score
    )
    scores = edges.rows.filter("src = dst").selectExpr("src", "shards", "1D AS score")
    # A shuffle hash join avoids sorting the edges, but holds each partition of scores in memory.
    join_strategy = "shuffle_hash" if num_nodes <= EDGES_PER_TASK else "merge"
    state = None
    for pass_number in count(1):
        for _ in range(_ITERATIONS_PER_PASS):
            scores = _propagate_scores(
                scores.hint(join_strategy), edges.rows, damping, has_hubs
            )
        state = Staged(
            scores,
            replaces=state,
            growth="sum(score - before)",
            change="max(abs(score - before) / before)",
        )
        scores = state.rows
        if state.figures["change"] * decay_iterations <= tolerance / 3:
            edges.discard()
            return scores.selectExpr("src AS node", "score")
        if pass_number <= _RESCALED_PASSES:
            # The total score converges much more slowly than the relative scores, so rescale
            # it to its fixed point.
            scale = 1 / (1 - state.figures["growth"] / (base_score * num_nodes))
            rescale_expr = (
                f"{base_score!r}D + (score - {base_score!r}D) * {scale!r}D AS score"
            )
            scores = scores.selectExpr("src", "shards", rescale_expr)


def _build_weighted_edges(edge_counts: DataFrame, edges_per_shard: int) -> DataFrame:
    """Return distinct edges weighted by their `share` of the source node's score.

    A hub's edges are hashed into shards to spread the join across tasks; `shards` is the target
    node's shard count. Each node also gets a zero-weight self-loop so that no iteration drops it.
    """
    endpoints = edge_counts.selectExpr(
        "stack(2, src, IF(src = dst, 0L, links), dst, 0L) AS (node, links)"
    )
    nodes = Staged(
        summarise(
            endpoints,
            ["node"],
            "sum(links) AS links_out",
            f"int(count_if(links > 0) DIV {edges_per_shard}) + 1 AS shards",
        )
    ).rows
    weighted_edges = (
        edge_counts.filter("src != dst")
        .join(
            nodes.selectExpr("node AS src", "links_out", "shards AS own_shards"), "src"
        )
        .join(nodes.selectExpr("node AS dst", "shards"), "dst")
        .selectExpr(
            "src",
            "pmod(hash(dst), own_shards) AS shard",
            "dst",
            "links / links_out AS share",
            "shards",
        )
    )
    return weighted_edges.unionByName(
        nodes.selectExpr(
            "node AS src", "0 AS shard", "node AS dst", "0D AS share", "shards"
        )
    )


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, damping: float, has_hubs: bool
) -> DataFrame:
    """Run one iteration. The edge shuffle is reused within a pass, so only scores are reshuffled."""
    join_keys = ["src"]
    if has_hubs:
        join_keys = ["src", "shard"]
        scores = scores.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
    return summarise(
        edges.join(scores.select(*join_keys, "score"), join_keys),
        ["dst AS src"],
        "max(shards) AS shards" if has_hubs else "1 AS shards",
        f"{1 - damping!r}D + {damping!r}D * sum(score * share) AS score",
        "max(IF(src = dst, score, NULL)) AS before",
    )
