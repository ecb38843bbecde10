"""Connect 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

The trie is traversed in node pairs, and a pair is pruned once the Hamming distance between its
prefixes exceeds the maximum. Spark expands the pairs until each fits in one task, which finishes
the traversal in NumPy.

Two fingerprints within distance d match exactly on at least one of d + 1 bit bands. The trie is
therefore built once per band, with that band rotated to the front, and traversal starts below it.
Each fingerprint is shuffled d + 1 times instead of once for every nearby prefix.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.operators.frames import broadcast_if_small, summarise, union_all
from ledgerloom.operators.graph_kernels import find_local_roots
from ledgerloom.sources.scratch import Staged, observe

ROWS_PER_TASK = 200_000

_FINGERPRINT_BITS = 64
_BITS_PER_PASS = 4
_PAIRS_PER_BATCH = 1 << 15
_EDGES_PER_BATCH = 500_000
# A node pair is keyed by its trie's rotation, the smaller prefix, and the XOR of the two prefixes.
_NODE_PAIR_KEY = ["rotation", "node", "difference"]


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, rows_per_task: int = ROWS_PER_TASK
) -> Staged:
    """Return edges (`src`, `dst`) between the distinct values of the `fingerprint` column.

    The edges give the same connected components as all pairs within `max_distance` would. Each
    task reduces its matches to a spanning forest, so a dense cluster doesn't emit every pair.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS or rows_per_task < 2:
        raise ValueError(
            "max_distance must be from 0 to 63, and rows_per_task at least 2"
        )
    depth = _FINGERPRINT_BITS // (max_distance + 1)
    members_df = fingerprints_df.selectExpr(
        "fingerprint",
        f"explode(sequence(0, {max_distance * depth}, {depth})) AS rotation",
    ).selectExpr(
        "*",
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, -rotation) AS bits",
        "0L AS difference",
    )
    edge_dfs, temp_tables = [], []
    while True:
        keyed_df = members_df.selectExpr(
            "*", f"shiftrightunsigned(bits, {_FINGERPRINT_BITS - depth}) AS prefix"
        )
        keyed_df = keyed_df.selectExpr(
            "*", "least(prefix, prefix ^ difference) AS node"
        )
        has_partner = "difference = 0 OR min(prefix) != max(prefix) AS has_partner"
        sizes_df, observation = observe(
            summarise(keyed_df, _NODE_PAIR_KEY, "count(*) AS size", has_partner),
            members="coalesce(sum(size), 0)",
        )
        oversized = Staged(sizes_df.filter(f"size > {rows_per_task}"), pairs="count(*)")
        temp_tables.append(oversized)
        oversized_df = broadcast_if_small(oversized.rows, oversized.figures["pairs"])
        task_sized_df = keyed_df.join(oversized_df, _NODE_PAIR_KEY, "left_anti")
        edge_dfs.append(
            _find_edges_in_tasks(
                task_sized_df,
                observation.get["members"] // rows_per_task,
                depth,
                max_distance,
            )
        )
        if not oversized.figures["pairs"]:
            break
        step = min(_BITS_PER_PASS, _FINGERPRINT_BITS - depth)
        remaining_df = keyed_df.join(oversized_df, _NODE_PAIR_KEY).filter("has_partner")
        temp_tables.append(Staged(_descend_trie(remaining_df, step, max_distance)))
        members_df = temp_tables[-1].rows
        depth = depth + step
    edges = Staged(union_all(edge_dfs))
    for table in temp_tables:
        table.discard()
    return edges


def _descend_trie(members_df: DataFrame, levels: int, max_distance: int) -> DataFrame:
    """Descend by `levels`, pairing each fingerprint's node with all nodes within `max_distance`."""
    children = f"sequence(0, {2**levels - 1})"
    return (
        members_df.selectExpr("*", f"explode({children}) AS more")
        .selectExpr(
            "fingerprint",
            "rotation",
            "bits",
            f"shiftleft(difference, {levels}) | more AS difference",
        )
        .filter(f"bit_count(difference) <= {max_distance}")
    )


def _find_edges_in_tasks(
    members_df: DataFrame, n_full_tasks: int, depth: int, max_distance: int
) -> DataFrame:
    def find_edges(bucket: pa.Table) -> pa.Table:
        return _find_bucket_edges(bucket, depth, max_distance)

    n_buckets = (
        n_full_tasks + 4 * members_df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        members_df.selectExpr(
            *_NODE_PAIR_KEY,
            "prefix != node AS is_second",
            "bits",
            "fingerprint",
            f"pmod(xxhash64({', '.join(_NODE_PAIR_KEY)}), {n_buckets}) AS bundle",
        )
        .groupBy("bundle")
        .applyInArrow(find_edges, "src bigint, dst bigint")
    )


def _find_bucket_edges(bucket: pa.Table, depth: int, max_distance: int) -> pa.Table:
    """Find spanning edges for all node pairs in a bucket. A node is a range of the sorted rows."""
    columns = {name: bucket[name].to_numpy() for name in bucket.column_names}
    columns["bits"] = columns["bits"].view(np.uint64)
    order = np.lexsort(
        [columns[name] for name in ("bits", "is_second", *_NODE_PAIR_KEY)]
    )
    columns = {name: values[order] for name, values in columns.items()}
    key_changed = np.any(
        [columns[name][1:] != columns[name][:-1] for name in _NODE_PAIR_KEY], axis=0
    )
    start = np.flatnonzero(np.append(True, key_changed))
    end = np.append(start[1:], len(order))
    split = end - np.add.reduceat(columns["is_second"].astype(np.int64), start)
    distance = np.bitwise_count(columns["difference"][start].view(np.uint64))
    pairs = np.array(
        [start, split, np.where(distance, split, start), end, distance], np.int32
    )
    fingerprints = columns["fingerprint"]
    edges = (
        pa.record_batch({"src": fingerprints[left], "dst": fingerprints[right]})
        for left, right in find_close_pairs(columns["bits"], pairs, depth, max_distance)
    )
    forest = pa.Table.from_batches(
        find_local_roots(edges, seed=0, limit=_EDGES_PER_BATCH),
        pa.schema({"node": pa.int64(), "root": pa.int64()}),
    )
    return forest.rename_columns(["src", "dst"])


def find_close_pairs(
    bits: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of all values within `max_distance` under the given trie node pairs.

    A node is a sorted range of `bits` sharing the first `depth` bits. Each column of `pairs` holds
    the start and end of two nodes (possibly the same one) and the distance between their prefixes.
    """

    @cache
    def count_preceding_ones(level: int) -> np.ndarray:
        bit = (bits >> np.uint64(_FINGERPRINT_BITS - 1 - level)) & np.uint64(1)
        return np.cumulative_sum(
            bit.astype(np.int32), dtype=np.int32, include_initial=True
        )

    stack = [(depth, pairs)]
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_BATCH:
            stack.append((level, pairs[:, _PAIRS_PER_BATCH:]))
        a, a_end, b, b_end, distance = pairs = pairs[:, :_PAIRS_PER_BATCH]
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[is_leaf_pair], b[is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        )
        yield left[is_match], right[is_match]

        should_expand = (
            ~is_leaf_pair & (a < a_end) & (b < b_end) & (distance <= max_distance)
        )
        if level == _FINGERPRINT_BITS or not should_expand.any():
            continue
        a, a_end, b, b_end, distance = pairs[:, should_expand]
        ones = count_preceding_ones(level)
        a_split = a_end - (ones[a_end] - ones[a])
        b_split = b_end - (ones[b_end] - ones[b])
        children = [
            np.array([a, a_split, b, b_split, distance]),
            np.array([a_split, a_end, b_split, b_end, distance]),
            np.array([a, a_split, b_split, b_end, distance + 1]),
            # Skip nodes paired with themselves, for which this duplicates the previous pair.
            np.array([a_split, a_end, b, b_split, distance + 1])[:, a != b],
        ]
        stack.append((level + 1, np.hstack(children)))
