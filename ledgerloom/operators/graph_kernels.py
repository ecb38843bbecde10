"""In-memory graph algorithms that a single task runs on a bounded set of edges."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of about `limit` edges, map every node to its local component's root."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= limit:
            yield _find_roots(pa.Table.from_batches(buffer), seed)
            buffer, row_count = [], 0
    if row_count:
        yield _find_roots(pa.Table.from_batches(buffer), seed)


def _find_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Run union-find. Tasks rank nodes by the same hash, so they tend to pick the same roots."""
    nodes, left, right = _index_nodes_by_hash(edges, seed)
    root = np.arange(len(nodes), dtype=np.int32)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    return pa.record_batch({"node": nodes, "root": nodes[root]})


def _index_nodes_by_hash(
    edges: pa.Table, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index nodes like `_index_nodes`, but in hash order."""
    nodes, src, dst = _index_nodes(edges)
    order = np.argsort(_hash_nodes(nodes, seed))
    rank = np.empty(len(nodes), np.int32)
    rank[order] = np.arange(len(nodes), dtype=np.int32)
    return nodes[order], rank[src], rank[dst]


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    hashes = nodes.view(np.uint64) + np.uint64(seed)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def find_local_cyclic_components(edges: pa.Table) -> pa.Table:
    """Find strongly connected components of two or more nodes, given all edges of each graph."""
    graphs = edges["graph"].combine_chunks().dictionary_encode()
    ids, src, dst = _index_nodes(edges)
    # Offset indices per graph, since the same ID in different graphs denotes different nodes.
    offset = graphs.indices.to_numpy().astype(np.int64) * len(ids)
    nodes, src, dst = _index_nodes(pa.table({"src": src + offset, "dst": dst + offset}))
    is_internal = np.isin(src, dst) & np.isin(dst, src)
    root_by_node = _strongly_connected_components(
        src[is_internal].tolist(), dst[is_internal].tolist()
    )
    members = nodes[list(root_by_node)]
    roots = nodes[list(root_by_node.values())]
    _, component, sizes = np.unique(roots, return_inverse=True, return_counts=True)
    is_cyclic = sizes[component] > 1
    return pa.table(
        {
            "graph": graphs.dictionary.take(members[is_cyclic] // len(ids)),
            "node": ids[members[is_cyclic] % len(ids)],
            "component": ids[roots[is_cyclic] % len(ids)],
        }
    )


def _strongly_connected_components(src: list[int], dst: list[int]) -> dict[int, int]:
    """Map each node to its strongly connected component's root, using Kosaraju's algorithm."""
    successors, predecessors = {}, {}
    for source, target in zip(src, dst, strict=True):
        successors.setdefault(source, []).append(target)
        predecessors.setdefault(target, []).append(source)
    postorder, visited = [], set()
    stack = [(node, False) for node in successors]
    while stack:
        node, is_finished = stack.pop()
        if is_finished:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend((target, False) for target in successors.get(node, ()))
    root_by_node = {}
    for root in reversed(postorder):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in root_by_node:
                root_by_node[node] = root
                stack.extend(predecessors.get(node, ()))
    return root_by_node


def compute_unscaled_ranks(edges: pa.Table, damping: float) -> pa.Table:
    """Compute unnormalised PageRank for disjoint graphs, given all edges of each.

    The result is the fixed point of `score = 1 - damping + damping * incoming`.
    """
    nodes, src, dst = _index_nodes(edges)
    weights = np.where(src == dst, 0, edges["links"].to_numpy())
    transition_probs = weights / np.maximum(np.bincount(src, weights), 1)[src]
    delta = np.full(len(nodes), 1 - damping)
    score = delta
    while delta.max() > 1e-12:
        delta = damping * np.bincount(dst, delta[src] * transition_probs, len(nodes))
        score = score + delta
    return pa.table({"node": nodes, "score": score})


def _index_nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes, and each edge's source and target as indices into them.

    `np.unique` could return both, but holds several 64-bit copies of all endpoints to do so.
    """
    endpoints = [
        chunk.to_numpy(False)
        for column in ("src", "dst")
        for chunk in edges[column].chunks
    ]
    nodes = np.concatenate(endpoints)
    nodes.sort()
    nodes = np.delete(nodes, np.flatnonzero(nodes[1:] == nodes[:-1]))
    indices = np.concatenate(
        [np.searchsorted(nodes, chunk).astype(np.int32) for chunk in endpoints]
    )
    return nodes, *np.split(indices, 2)


# Pickle these functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
