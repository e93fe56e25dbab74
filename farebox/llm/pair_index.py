"""Vectorized byte-pair encoding (BPE) merges over a block of words, using a pair position index.

The index maps each mergeable pair to all positions where it occurs. Merges are applied in
ascending rank order, each at all of its positions at once, and only the pairs that a merge creates
are added to the index. Stale entries are dropped lazily when their rank is processed.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

from farebox.llm.texts import find, find_run_starts

NO_SYMBOL = -1


class Merges:
    """A BPE merge table with the `left`, `right` and `merged` token for each rank.

    Each merged token must be produced by exactly one merge, before any merge uses it, as in any
    trained vocabulary. This makes merging in rank order across all words equivalent to doing so
    within each word.
    """

    def __init__(self, table: np.ndarray):
        self.table = table = np.asarray(table, np.int64).reshape(-1, 3)
        ranks = np.arange(len(table))
        rank_by_token = np.full(table.max(initial=0) + 1, -1)
        rank_by_token[table[:, 2]] = ranks
        left_ranks, right_ranks, merged_ranks = rank_by_token[table.T]
        if np.any(
            (left_ranks >= ranks) | (right_ranks >= ranks) | (merged_ranks != ranks)
        ):
            raise ValueError("a token is made by two merges, or used before it is made")
        pairs = table[:, 0] << 32 | table[:, 1]
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]

    def ranks(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs and the ranks of those pairs."""
        found, indices = find(self._pairs, left.astype(np.int64) << 32 | right)
        return found, self._ranks[indices]


def merge_words(
    symbols: np.ndarray, bounds: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the merges to every word and return the resulting tokens and word bounds.

    Word i is `symbols[bounds[i]:bounds[i+1]]` and must not be empty. Each word's symbols form a
    doubly linked list whose ends point to a shared sentinel position.
    """
    sentinel = len(symbols)
    symbols = np.append(symbols, NO_SYMBOL).astype(np.int32)
    all_positions = np.arange(sentinel + 1, dtype=np.int32)
    next_pos = np.minimum(all_positions + 1, sentinel)
    prev_pos = all_positions - 1
    next_pos[bounds[1:] - 1] = prev_pos[bounds[:-1]] = sentinel
    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def add_to_index(positions: np.ndarray) -> None:
        found, ranks = merges.ranks(symbols[positions], symbols[next_pos[positions]])
        order = np.argsort(ranks)
        ranks = ranks[order]
        positions = positions[found][order]
        starts = find_run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in positions_by_rank:
                positions_by_rank[rank] = []
                heappush(rank_heap, rank)
            positions_by_rank[rank].append(positions[start:end])

    add_to_index(all_positions)
    while rank_heap:
        rank = heappop(rank_heap)
        left, right, merged = merges.table[rank].tolist()
        positions = np.concatenate(positions_by_rank.pop(rank))
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _select_non_overlapping_pairs(np.sort(positions), next_pos)
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged, NO_SYMBOL
        next_pos[positions] = successors = next_pos[right_positions]
        prev_pos[successors] = positions
        predecessors = prev_pos[positions]
        add_to_index(
            np.concatenate([positions, predecessors[symbols[predecessors] != merged]])
        )

    token_positions = np.flatnonzero(symbols != NO_SYMBOL)
    return symbols[token_positions], np.searchsorted(token_positions, bounds)


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select every other pair in each run of identical symbols, so that merges do not overlap."""
    indices = np.arange(len(positions))
    overlaps = np.append(False, next_pos[positions[:-1]] == positions[1:])
    run_start = np.maximum.accumulate(np.where(overlaps, 0, indices))
    return positions[(indices - run_start) % 2 == 0]
