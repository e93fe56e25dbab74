"""Vectorized word splitting and hashing for batches of texts within a task.

Words and word n-grams are compared by 64-bit hash, so the collision probability for any given
pair is about one in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"
# Small enough for a block's arrays to fit in a CPU core's cache.
BLOCK_BYTES = 1 << 19
# Hashing is vectorized for spans up to this length. Longer spans are hashed individually.
SHORT_SPAN_BYTES = 24

# SplitMix64 constants (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in _MIX_STEPS:
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the targets found in a sorted array, and their indices in that array."""
    indices = np.searchsorted(sorted_values, targets)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == targets[found]
    return found, indices[found]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the eight bytes starting at each offset, as little-endian integers."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_long_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(spans))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans, optimized for short ones. `data` needs seven bytes after the last span."""
    uint64_view = sliding_uint64_view(data)
    lengths = ends - starts
    head = uint64_view[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(head + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = uint64_view[starts[pending] + offset] & LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    hashes[pending] = hash_long_spans(data, starts[pending], ends[pending])
    return hashes


def iter_block_slices(texts: Sequence[bytes]) -> Iterator[slice]:
    """Yield slices that group consecutive whole texts into blocks of about BLOCK_BYTES."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= BLOCK_BYTES or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield a partition's `doc_id` and binary `text` values in blocks."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy().astype(np.int64)
        texts = batch["text"].to_pylist()
        for block_slice in iter_block_slices(texts):
            yield doc_ids[block_slice], texts[block_slice]


def join_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Join texts with newlines, adding a leading newline and trailing padding.

    Returns the bytes and each text's start offset, plus the offset where a next text would start.
    """
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return b"\n".join([b"", *texts, b"\n" * 8]), offsets


class Words:
    """Word spans and hashes for a batch of texts. A word is a run of bytes not in `separators`.

    Word i is `data[starts[i]:ends[i]]`, has hash `hashes[i]` and belongs to text `owners[i]`.
    Text t has `counts[t]` words and starts at word index `bounds[t]` and byte `offsets[t]`.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        data, self.offsets = join_texts(texts)
        self.data = data.lower() if lower else data
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.hashes = hash_spans(self.data, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each `size`-word n-gram within a single text."""
        count = max(len(self.hashes) - size + 1, 0)
        hashes = self.hashes[:count].copy()
        for step in range(1, size):
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[step : step + count]
        window_starts = np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])
        return window_starts, mix64(hashes.take(window_starts))
