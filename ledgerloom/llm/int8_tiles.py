"""Top-k inner product search between two blocks of vectors, pruned using int8 quantisation."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

_TILE_CELLS = 1 << 20
# Dot products of int8 codes up to this dimension stay below 2**24, so they are exact in float32.
_EXACT_FLOAT32_WIDTH = 1040
# Relative tolerance for rounding error in the bounds and the recomputed scores.
_ROUNDING_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Vectors stored as `scale` times int8 `codes`, with upper bounds on their norms and errors."""

    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled).astype(np.int8)
        scale = max_abs / 127
        norm = np.linalg.norm(scaled, axis=1)
        error = np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_TOLERANCE * norm
        return cls(codes, scale, scale * (norm + error), scale * error)


def top_k_inner_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and exact scores of each query's top `k` vectors, excluding its own id.

    The error of a quantised product is at most `|q| * error(x) + error(q) * |x|`. Vectors whose
    upper bound is below the k-th largest lower bound are pruned; the rest are rescored exactly.
    """
    ids, vectors = _drop_excess_duplicates(ids, vectors, k + 1)
    int8_vectors = QuantisedVectors.of(vectors)
    # NumPy has no int8 matmul kernel, so use BLAS with a float type wide enough to avoid rounding.
    exact_dtype = np.float32 if vectors.shape[1] <= _EXACT_FLOAT32_WIDTH else np.float64
    codes = int8_vectors.codes.T.astype(exact_dtype)
    queries_per_tile = max(1, _TILE_CELLS // len(ids))
    for start in range(0, len(queries), queries_per_tile):
        tile = slice(start, start + queries_per_tile)
        int8_queries = QuantisedVectors.of(queries[tile])
        estimate = (int8_queries.codes.astype(exact_dtype) @ codes) * np.outer(
            int8_queries.scale, int8_vectors.scale
        )
        max_error = np.column_stack([int8_queries.length, int8_queries.error]) @ [
            int8_vectors.error,
            int8_vectors.length,
        ]
        is_not_self = query_ids[tile, None] != ids
        lower_bound = np.where(is_not_self, estimate - max_error, -np.inf)
        kth = max(len(ids) - k, 0)
        threshold = np.partition(lower_bound, kth, axis=1)[:, kth, None]
        is_candidate = is_not_self & ~(estimate + max_error < threshold)
        for query, candidates in zip(
            queries[tile], map(np.flatnonzero, is_candidate), strict=True
        ):
            # Sum from left to right so that identical vectors get identical scores in every tile.
            scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            yield ids[candidates[top_k]], scores[top_k]


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the `max_copies` smallest ids per distinct vector, since ties are broken by id."""
    vector_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    rank_in_group = np.arange(len(order)) - group_ids[order].searchsorted(
        group_ids[order]
    )
    keep_indices = order[rank_in_group < max_copies]
    return ids[keep_indices], vectors[keep_indices]
