"""Byte-pair merging in rank order, using a bucket queue indexed by a hierarchical bitmap."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

NO_RANK = np.iinfo(np.int32).max


class RankQueue:
    """Priority queue of pending merge positions, with one bucket per rank.

    A set bit in the lowest bitmap level marks a non-empty bucket. In higher levels it marks a
    non-zero 64-bit word in the level below. Finding the lowest rank takes one find-first-set per
    level.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (num_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position by rank, skipping those with `NO_RANK`."""
        mergeable = ranks != NO_RANK
        entries = np.sort(
            ranks[mergeable].astype(np.int64) << 32 | positions[mergeable]
        )
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        boundaries = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(ranks)]):
            self._bucket(ranks.item(start)).append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked non-empty bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _bucket(self, rank: int) -> list[np.ndarray]:
        if rank not in self._buckets:
            self._buckets[rank] = []
            index = rank
            for level in self._levels:
                index, bit = divmod(index, 64)
                level[index] |= 1 << bit
        return self._buckets[rank]


def merge_pairs(
    tokens: np.ndarray,
    pair_rank: Callable[[np.ndarray, np.ndarray], np.ndarray],
    num_ranks: int,
) -> np.ndarray:
    """Merge adjacent tokens until no merges remain, lowest rank first and leftmost on ties.

    A merged pair's rank is its token id. `tokens` must start and end with a sentinel token that
    never merges, and may contain more sentinels as separators. This lets many pre-tokens share one
    queue, with each bucket merged in one vectorised step. A long pre-token costs no more than many
    short ones.
    """
    tokens = tokens.copy()
    positions = np.arange(len(tokens), dtype=np.int32)
    prev_pos, next_pos = positions - 1, positions + 1
    is_active = np.ones(len(tokens), bool)
    pending_ranks = np.append(pair_rank(tokens[:-1], tokens[1:]), np.int32(NO_RANK))
    queue = RankQueue(num_ranks)
    queue.push(pending_ranks, positions)
    while queue:
        rank, entries = queue.pop()
        # An entry is stale if either of its tokens was merged elsewhere after it was enqueued.
        entries = np.sort(entries[pending_ranks[entries] == rank])
        if not len(entries):
            continue
        left = _drop_overlapping_pairs(entries, next_pos)
        right = next_pos[left]
        before, after = prev_pos[left], next_pos[right]
        token_before = tokens[before]
        adjacent = (after[:-1] == left[1:]).nonzero()[0]
        before[adjacent + 1], token_before[adjacent + 1] = left[adjacent], rank
        merged = np.full(len(left), rank)
        rank_before = pair_rank(token_before, merged)
        rank_after = pair_rank(merged, tokens[after])

        # A new pair with a lower rank must merge first, so requeue the rest of this bucket.
        if len(preempting := (np.minimum(rank_before, rank_after) < rank).nonzero()[0]):
            merges = np.stack([left, right, before, after, rank_before, rank_after])
            left, right, before, after, rank_before, rank_after = merges[
                :, : preempting[0] + 1
            ]
            deferred = entries[entries > left[-1]]
            queue.push(pending_ranks[deferred], deferred)

        tokens[left], is_active[right] = rank, False
        next_pos[left], prev_pos[after] = after, left
        pending_ranks[right], pending_ranks[left] = NO_RANK, rank_after
        pending_ranks[before] = rank_before
        queue.push(
            np.concatenate([rank_before, rank_after]), np.concatenate([before, left])
        )
    return tokens[is_active]


def _drop_overlapping_pairs(entries: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (such as `aaaa`), starting with the first."""
    overlaps = next_pos[entries[:-1]] == entries[1:]
    if not overlaps.any():
        return entries
    index = np.arange(len(entries))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, index))
    return entries[(index - run_start) % 2 == 0]
