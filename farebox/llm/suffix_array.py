"""Build suffix arrays within a task by grouping suffixes by Lyndon prefix (Baier, CPM 2016).

Construction is sequential within a text, so it is vectorized across texts: each array operation
advances all of them by one step. This is most efficient for texts of similar length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farebox.llm.texts import LOW_BYTE_MASKS, find_run_starts

# Texts are read as machine words, which reduces the number of suffixes to sort by this factor.
SYMBOL_BYTES = 8


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    shifts = np.repeat(starts + sizes - np.cumsum(sizes), sizes)
    return shifts + np.arange(len(shifts))


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = find_run_starts(values)
    return starts, np.concatenate([starts[1:], [len(values)]]) - starts


class _SuffixGroups:
    """Ordered groups of the suffixes of all texts, each identified by its first suffix array slot.

    A text's positions and slots cover the same index range. The first index, its root, represents
    the empty suffix, which sorts before all others. Suffixes are initially grouped by text and
    first symbol.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.ends = np.cumsum(lengths + 1)
        self.roots = self.ends - lengths - 1
        text_ids = np.arange(len(lengths), dtype=np.min_scalar_type(len(lengths)))
        symbol_text_ids = np.repeat(text_ids, lengths)
        starts = self.roots - text_ids
        order = np.argsort(symbols)
        order = order[np.argsort(symbol_text_ids[order], kind="stable")]
        self.slots = np.insert(order + symbol_text_ids + 1, starts, self.roots)

        first_symbols = np.insert(symbols[order], starts, 0)
        is_boundary = np.concatenate(
            [[True], first_symbols[1:] != first_symbols[:-1], [True]]
        )
        is_boundary[self.roots] = is_boundary[self.roots + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        self.size, self.group, self.slot_of = np.zeros((3, len(self.slots)), np.int64)
        self.size[boundaries[:-1]] = np.diff(boundaries)
        self.group[self.slots] = np.repeat(boundaries[:-1], np.diff(boundaries))
        self.slot_of[self.slots] = np.arange(len(self.slots))

    def promote(self, suffixes: np.ndarray, extension_counts: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their group, by ascending extension count."""
        sort_keys = self.group[suffixes] << 32 | extension_counts
        order = np.argsort(sort_keys, kind="stable")
        suffixes = suffixes[order]
        sort_keys = sort_keys[order]
        run_starts, moved_counts = _find_runs(sort_keys >> 32)
        source_groups = sort_keys[run_starts] >> 32
        self.size[source_groups] -= moved_counts
        boundaries = source_groups + self.size[source_groups]
        old_slots = self.slot_of[suffixes]
        new_slots = _concat_ranges(boundaries, moved_counts)

        self.slots[old_slots] = -1
        displaced = self.slots[new_slots]
        free_slots = old_slots[old_slots < np.repeat(boundaries, moved_counts)]
        displaced = displaced[displaced >= 0]
        self.slots[free_slots], self.slot_of[displaced] = displaced, free_slots
        self.slots[new_slots], self.slot_of[suffixes] = suffixes, new_slots

        run_starts, sizes = _find_runs(sort_keys)
        self.size[new_slots[run_starts]] = sizes
        self.group[suffixes] = np.repeat(new_slots[run_starts], sizes)


def _group_by_lyndon_prefix(groups: _SuffixGroups) -> np.ndarray:
    """Refine the groups to one Lyndon prefix each, and return the previous smaller suffixes.

    Groups are processed in descending order. Each appends its prefix to that of its members'
    previous smaller suffixes, which are then promoted above the rest of their group.
    """
    group_ids = groups.group
    prev_smaller = np.arange(len(groups.slots)) - 1
    roots, cursors = groups.roots, groups.ends
    while (is_active := cursors > roots + 1).any():
        roots = roots[is_active]
        cursors = group_ids[groups.slots[cursors[is_active] - 1]]
        pending = members = groups.slots[_concat_ranges(cursors, groups.size[cursors])]
        while len(pending):
            pending = pending[group_ids[prev_smaller[pending]] >= group_ids[pending]]
            prev_smaller[pending] = prev_smaller[prev_smaller[pending]]
        parents = prev_smaller[members]
        parents = np.sort(parents[groups.size[group_ids[parents]] > 1])
        if len(parents):
            run_starts, extension_counts = _find_runs(parents)
            groups.promote(parents[run_starts], extension_counts)
    return prev_smaller


def _order_within_groups(groups: _SuffixGroups, prev_smaller: np.ndarray) -> np.ndarray:
    """Sort each group's members by the suffix that follows their Lyndon prefix."""
    slots = np.zeros_like(prev_smaller)
    next_slot = np.arange(len(prev_smaller))
    is_unplaced = np.ones(len(prev_smaller), bool)
    is_unplaced[groups.roots] = False
    cursors = groups.roots
    suffixes = groups.ends - 1
    last_slots = groups.ends - 1
    while len(cursors):
        is_new = is_unplaced[suffixes]
        new_suffixes = suffixes[is_new]
        group_ids = groups.group[new_suffixes]
        slots[next_slot[group_ids]], is_unplaced[new_suffixes] = new_suffixes, False
        next_slot[group_ids] += 1

        suffixes = prev_smaller[suffixes]
        is_chain_end = ~(is_new & is_unplaced[suffixes])
        cursors = cursors + is_chain_end
        if not (is_active := cursors <= last_slots).all():
            state = cursors, suffixes, last_slots, is_chain_end
            cursors, suffixes, last_slots, is_chain_end = (
                array[is_active] for array in state
            )
        suffixes = np.where(is_chain_end, slots[cursors] - 1, suffixes)
    return slots


def build_suffix_arrays(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as indices into `symbols`.

    `symbols` holds concatenated texts of the given `lengths`. Suffixes stop at text boundaries.
    """
    groups = _SuffixGroups(symbols, lengths)
    slots = _order_within_groups(groups, _group_by_lyndon_prefix(groups))
    return (
        np.delete(slots, groups.roots) - np.repeat(np.arange(len(lengths)), lengths) - 1
    )


def _common_prefix_lengths(
    symbols: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) array in bytes, counting at least up to `limit`."""
    width = limit // SYMBOL_BYTES + 2
    prefixes = sliding_window_view(np.pad(symbols, (0, width)), width)[suffix_array]
    diffs = prefixes[1:] ^ prefixes[:-1]
    diffs[:, -1] = 1
    first_mismatch = np.argmax(diffs != 0, axis=1)
    trailing_bytes = np.searchsorted(
        LOW_BYTE_MASKS, diffs[np.arange(len(first_mismatch)), first_mismatch]
    )
    return np.append(0, (first_mismatch + 1) * SYMBOL_BYTES - trailing_bytes)


def find_repeated_windows(
    texts: Sequence[tuple[int, bytes]], group_ids: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and offset of each repeated `window_size`-byte window, sorted ascending.

    Adjacent texts with the same value in `group_ids` share a suffix array. Only windows whose
    offsets are equal modulo SYMBOL_BYTES are compared, so the caller aligns the texts by passing
    each as (padding, text). Two windows are equal if the suffixes at their first symbol boundary
    match for the rest of the window and the bytes before that boundary also match.
    """
    padded = [
        bytes(pad) + text + bytes(-(pad + len(text)) % SYMBOL_BYTES)
        for pad, text in texts
    ]
    sizes = np.array(list(map(len, padded)))
    text_starts = np.cumsum(sizes) - sizes + [pad for pad, _ in texts]
    last_starts = text_starts + [len(text) - window_size for _, text in texts]
    symbols = np.frombuffer(b"".join(padded), ">u8").astype(np.uint64)
    text_ids = np.repeat(np.arange(len(texts)), sizes // SYMBOL_BYTES)

    suffix_array = build_suffix_arrays(
        symbols, np.add.reduceat(sizes, find_run_starts(group_ids)) // SYMBOL_BYTES
    )
    suffix_array = suffix_array[
        (suffix_array - 1) * SYMBOL_BYTES < last_starts[text_ids[suffix_array]]
    ]
    lcp = _common_prefix_lengths(symbols, suffix_array, window_size)
    min_starts = text_starts[text_ids[suffix_array]]
    max_starts = last_starts[text_ids[suffix_array]]
    is_repeated = np.zeros(len(symbols) * SYMBOL_BYTES, bool)
    for prefix_length in range(SYMBOL_BYTES):
        starts = suffix_array * SYMBOL_BYTES - prefix_length
        valid_indices = np.flatnonzero((starts >= min_starts) & (starts <= max_starts))
        lcp_groups = np.cumsum(lcp < window_size - prefix_length)[valid_indices]
        prefixes = (
            symbols[suffix_array[valid_indices] - 1] & LOW_BYTE_MASKS[prefix_length]
        )
        order = np.lexsort((prefixes, lcp_groups))
        duplicates = np.flatnonzero(
            (np.diff(lcp_groups[order]) == 0) & (np.diff(prefixes[order]) == 0)
        )
        is_repeated[
            starts[valid_indices[order[np.append(duplicates, duplicates + 1)]]]
        ] = True
    starts = np.flatnonzero(is_repeated)
    window_text_ids = text_ids[starts // SYMBOL_BYTES]
    return window_text_ids, starts - text_starts[window_text_ids]
