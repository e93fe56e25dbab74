"""Lossless counting quotient filters (based on Pandey et al., SIGMOD 2017).

An n-gram's word ids are packed into a key and passed through an invertible hash, which distributes
keys uniformly. The high bits identify the shard and the next bits are the quotient; neither is
stored explicitly. All other bits are stored as the remainder, so distinct n-grams never collide.

Slots are sorted by key, so filters can be merged like sorted lists and split into finer shards by
slicing. Filters are bulk-built and immutable, so they have no empty slots.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from farebox.llm.texts import GOLDEN_RATIO_64, mix64, find_run_starts

PERMUTATION_ROUNDS = 3
# Number of entries to buffer before merging.
MERGE_ENTRIES = 1 << 20


class KeyCounts(NamedTuple):
    """Keys, stored as one row of 64-bit integers per limb, and their occurrence counts."""

    keys: np.ndarray
    counts: np.ndarray


class QuotientFilter(NamedTuple):
    """The encoded key counts of one shard.

    `occupieds` has a bit set for each quotient present, and `runends` for the last slot of each
    quotient's run, so the n-th set bits of the two bitmaps correspond. `repeated` marks slots with
    a count above one; only those slots have a counter.
    """

    slots: int
    occupieds: bytes
    runends: bytes
    remainders: bytes
    repeated: bytes
    counters: bytes


def _bits(packed: bytes, count: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)


def _to_low_bytes(values: np.ndarray, width: int) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def _from_low_bytes(columns: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(columns), 8), np.uint8)
    padded[:, : columns.shape[1]] = columns
    return padded.view("<u8").ravel()


@dataclass(frozen=True)
class KeyLayout:
    """The key layout for n-grams of `length` word ids, each `id_bits` wide.

    A key uses as many 64-bit limbs as its ids require. The first limb is XORed with a hash of the
    others and then permuted, and provides the shard and quotient bits.
    """

    length: int
    id_bits: int

    @property
    def widths(self) -> list[int]:
        """The bit width of each limb."""
        return [
            len(ids) * self.id_bits
            for ids in batched(range(self.length), 64 // self.id_bits)
        ]

    def keys(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode n-grams as keys, where `ids[i]` holds the i-th word id of every n-gram."""
        keys = np.zeros((len(self.widths), len(ids[0])), np.uint64)
        for limb, columns in zip(keys, batched(ids, 64 // self.id_bits)):
            for column in columns:
                limb <<= self.id_bits
                limb |= column.astype(np.uint64)
        first_limb = keys[0]
        mask = (1 << self.widths[0]) - 1
        half_width = (self.widths[0] + 1) // 2
        first_limb ^= self._influence(keys)
        for _ in range(PERMUTATION_ROUNDS):
            first_limb *= GOLDEN_RATIO_64
            first_limb &= mask
            first_limb ^= first_limb >> half_width
        return keys

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into n-grams, with one row of word ids per key."""
        first_limb = keys[0].copy()
        mask = (1 << self.widths[0]) - 1
        half_width = (self.widths[0] + 1) // 2
        for _ in range(PERMUTATION_ROUNDS):
            first_limb ^= first_limb >> half_width
            first_limb *= pow(int(GOLDEN_RATIO_64), -1, 1 << 64)
            first_limb &= mask
        limbs = [first_limb ^ self._influence(keys), *keys[1:]]
        columns = [
            limb >> shift & (1 << self.id_bits) - 1
            for limb, width in zip(limbs, self.widths)
            for shift in reversed(range(0, width, self.id_bits))
        ]
        return np.stack(columns, axis=1).view(np.int64)

    def _influence(self, keys: np.ndarray) -> np.ndarray:
        tail_hash = np.zeros(1, np.uint64)
        for limb in keys[1:]:
            tail_hash = mix64(tail_hash + limb)
        return tail_hash & (1 << self.widths[0]) - 1

    def _split(self, shard_bits: int, num_slots: int) -> tuple[int, int, list[int]]:
        """Return the first limb's quotient and remainder bit widths, and the bytes stored per limb.

        Remainders use the fewest whole bytes that leave at most four possible quotients per slot.
        """
        available_bits = self.widths[0] - shard_bits
        stored_bits = [
            max(available_bits - num_slots.bit_length() - 1, 0),
            *self.widths[1:],
        ]
        byte_widths = [(bits + 7) // 8 for bits in stored_bits]
        remainder_bits = min(8 * byte_widths[0], available_bits)
        return available_bits - remainder_bits, remainder_bits, byte_widths

    def filters(
        self, key_counts: KeyCounts, shard_bits: int
    ) -> Iterator[tuple[int, QuotientFilter]]:
        """Split `merged` counts into 2 ** shard_bits shards and yield each non-empty (shard, filter)."""
        shards = key_counts.keys[0] >> self.widths[0] - shard_bits
        starts = find_run_starts(shards).tolist()
        for start, end in zip(starts, [*starts[1:], len(shards)]):
            keys = key_counts.keys[:, start:end]
            counts = key_counts.counts[start:end]
            quotient_bits, remainder_bits, byte_widths = self._split(
                shard_bits, end - start
            )
            quotients = keys[0] >> remainder_bits & (1 << quotient_bits) - 1
            occupieds = np.zeros(1 << quotient_bits, bool)
            occupieds[quotients] = True
            repeated = counts > 1
            buffers = (
                np.packbits(occupieds),
                np.packbits(np.append(quotients[1:] != quotients[:-1], True)),
                np.hstack(list(map(_to_low_bytes, keys, byte_widths))),
                np.packbits(repeated),
                _to_low_bytes(
                    counts[repeated], (int(counts.max()).bit_length() + 7) // 8
                ),
            )
            yield int(shards[start]), QuotientFilter(
                end - start, *(buf.tobytes() for buf in buffers)
            )

    def counts(
        self, shard_filter: QuotientFilter, shard: int, shard_bits: int
    ) -> KeyCounts:
        """Decode a shard's filter into keys and counts, sorted by key."""
        quotient_bits, remainder_bits, byte_widths = self._split(
            shard_bits, shard_filter.slots
        )
        columns = np.frombuffer(shard_filter.remainders, np.uint8).reshape(
            shard_filter.slots, sum(byte_widths)
        )
        keys = np.stack(
            list(map(_from_low_bytes, np.hsplit(columns, np.cumsum(byte_widths)[:-1])))
        )
        quotients = np.flatnonzero(_bits(shard_filter.occupieds)).astype(np.uint64)
        run_lengths = np.diff(np.flatnonzero(_bits(shard_filter.runends)), prepend=-1)
        keys[0] |= np.repeat(
            (quotients | shard << quotient_bits) << remainder_bits, run_lengths
        )
        counts = np.ones(shard_filter.slots, np.int64)
        if shard_filter.counters:
            repeated = _bits(shard_filter.repeated, shard_filter.slots)
            counters = np.frombuffer(shard_filter.counters, np.uint8).reshape(
                repeated.sum(), -1
            )
            counts[repeated] = _from_low_bytes(counters)
        return KeyCounts(keys, counts)


def merged(pieces: Sequence[KeyCounts]) -> KeyCounts:
    """Sum partial counts by key and return them sorted by key."""
    keys, counts = (np.concatenate(column, axis=-1) for column in zip(*pieces))
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    keys = keys.take(order, axis=1)
    run_starts = np.flatnonzero(
        np.append(True, np.any(keys[:, 1:] != keys[:, :-1], axis=0))
    )
    return KeyCounts(
        keys.take(run_starts, axis=1), np.add.reduceat(counts[order], run_starts)
    )


def merge_in_batches(pieces: Iterable[KeyCounts]) -> Iterator[KeyCounts]:
    """Buffer partial counts and yield a merged batch on reaching MERGE_ENTRIES or the end of input."""
    buffer, num_entries = [], 0
    for key_counts in pieces:
        buffer.append(key_counts)
        num_entries += len(key_counts.counts)
        if num_entries >= MERGE_ENTRIES:
            batch, buffer, num_entries = merged(buffer), [], 0
            yield batch
    if num_entries:
        yield merged(buffer)
