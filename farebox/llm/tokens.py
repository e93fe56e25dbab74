"""Byte-level BPE tokenization of text columns, using a vocabulary in tiktoken's rank format."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from farebox.llm.frames import giving_memory_back
from farebox.llm.stretches import (
    is_space_prefixed_word,
    get_bytes_and_offsets,
    concat_selected_lists,
    split_segments,
    dictionary_encode_segments,
)
from farebox.llm.texts import (
    BLOCK_BYTES,
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    find_run_starts,
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for these vocabularies, applied before BPE merges.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The lookahead only splits the last character off a whitespace run, but it makes tiktoken
# backtrack on every word and overflow its stack on long runs, so that split is applied up front.
_PLAIN_PATTERN = PATTERN.replace(r"|\s+(?!\S)", "")
_WHITESPACE_RUN_END = regex.compile(
    r"(?<=\p{White_Space})(?=\p{White_Space}\P{White_Space})"
)
# Text whose only whitespace is single interior newlines. Surrounding it with newlines does not
# change how it is split.
_SINGLE_WORD_LINES_PATTERN = r"^[^\pZ\p{Cc}]+(\n[^\pZ\p{Cc}]+)*$"
# Each worker caches token counts for at most 2 ** CACHE_BITS segments, at 17 bytes per entry.
CACHE_BITS = 21
# The longest segment that can be packed into two 64-bit integers along with its length.
_MAX_CACHE_KEY_BYTES = 15


def _merged(mask: np.ndarray, if_true: pa.Array, if_false: pa.Array) -> pa.Array:
    """Merge two arrays that were split by `mask`, restoring the original order."""
    positions = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask))
    return pa.concat_arrays([if_true, if_false]).take(positions - 1)


class _Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "vocabulary",
            pat_str=_PLAIN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = list(map(len, ranks))

    def _alone(self, segment: str) -> list[int]:
        tokens = []
        for part in _WHITESPACE_RUN_END.split(segment):
            tokens += self._encoding.encode_ordinary(part)
        return tokens

    def _together(self, segments: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(segments)
        tokens = self._encoding.encode_to_numpy(data.tobytes().decode()).astype(
            np.int32
        )
        starts = np.searchsorted(
            np.cumsum(self._lengths.take(tokens)), offsets, side="right"
        )
        return pa.ListArray.from_arrays(starts.astype(np.int32), tokens)

    def _unspaced(self, segments: pa.Array) -> pa.Array:
        is_batchable = pc.match_substring_regex(
            segments, _SINGLE_WORD_LINES_PATTERN
        ).to_numpy(zero_copy_only=False)
        batch_tokens = self._together(
            pc.binary_replace_slice(segments.filter(is_batchable), 0, 0, "\n")
        )
        other_tokens = pa.array(
            map(self._alone, segments.filter(~is_batchable).to_pylist()),
            batch_tokens.type,
        )
        return _merged(is_batchable, pc.list_slice(batch_tokens, 1), other_tokens)

    def tokens(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token IDs. Context-independent segments are encoded in one call."""
        is_prefixed = is_space_prefixed_word(segments)
        prefixed = segments.filter(is_prefixed)
        others = segments.filter(~is_prefixed)
        return _merged(is_prefixed, self._together(prefixed), self._unspaced(others))


class _CachedTokenCounter:
    """Counts tokens, caching the counts of short segments across batches.

    Each slot stores the segment's exact bytes as its key, so a collision only causes re-encoding.
    """

    def __init__(self, encoder: _Encoder, cache_bits: int = CACHE_BITS):
        self._encoder, self._bits = encoder, cache_bits
        self._keys = np.zeros((1 << cache_bits, 2), np.uint64)
        self._sizes = np.zeros(1 << cache_bits, np.uint8)

    def _of_stretches(self, segments: pa.LargeStringArray) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(segments)
        uint64_view = sliding_uint64_view(data.tobytes() + bytes(8))
        lengths = np.diff(offsets)
        key_heads = uint64_view[offsets[:-1]] & LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        key_tails = np.minimum(lengths, _MAX_CACHE_KEY_BYTES + 1).view(np.uint64)
        long_indices = np.flatnonzero(lengths > 8)
        tail_bytes = uint64_view[offsets[long_indices] + 8] & LOW_BYTE_MASKS.take(
            lengths[long_indices] - 8, mode="clip"
        )
        key_tails[long_indices] |= tail_bytes << 8
        slots = (
            (key_heads ^ key_tails * GOLDEN_RATIO_64) * GOLDEN_RATIO_64
            >> 64 - self._bits
        ).view(np.int64)

        cached_keys = self._keys.take(slots, axis=0)
        counts = self._sizes.take(slots).astype(np.int64)
        misses = np.flatnonzero(
            (cached_keys[:, 0] != key_heads) | (cached_keys[:, 1] != key_tails)
        )
        uncached = segments.take(misses).dictionary_encode()
        counts[misses] = (
            self._encoder.tokens(uncached.dictionary)
            .value_lengths()
            .take(uncached.indices)
        )

        misses = misses[lengths[misses] <= _MAX_CACHE_KEY_BYTES]
        target_slots, first_indices = np.unique(slots[misses], return_index=True)
        misses = misses[first_indices]
        self._keys[target_slots, 0], self._keys[target_slots, 1] = (
            key_heads[misses],
            key_tails[misses],
        )
        self._sizes[target_slots] = counts[misses]
        return counts

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        texts, counts = texts.cast(pa.large_string()), np.zeros(len(texts), np.int64)
        block_starts = find_run_starts(
            get_bytes_and_offsets(texts)[1][:-1] // BLOCK_BYTES
        )
        for start, end in pairwise([*block_starts.tolist(), len(texts)]):
            segments, offsets = split_segments(texts[start:end])
            cumulative_counts = np.append(0, np.cumsum(self._of_stretches(segments)))
            counts[start:end] = np.diff(cumulative_counts[offsets])
        return counts


class Tokenizer:
    """Tokenizes texts of any length, appending `end_of_text` to each non-empty token sequence.

    Null texts produce no tokens. The vocabulary is read on the driver and broadcast. `path`
    defaults to DEFAULT_VOCABULARY in the directory set by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = (
            line.split() for line in vocab_path.read_bytes().splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)
        # A worker keeps its copy of a broadcast only while its tasks use it, which limits the
        # lifetime of this cache.
        self._worker_cache = spark.sparkContext.broadcast({})

    def _counter(self) -> _CachedTokenCounter:
        """Get or create this worker's counter, so cached counts are reused across tasks."""
        cache = self._worker_cache.value
        if "counter" not in cache:
            cache["counter"] = _CachedTokenCounter(_Encoder(self._ranks.value))
        return cache["counter"]

    def count(self, text: Column) -> Column:
        """Return each text's token count, equal to the length of its `ids`."""

        @arrow_udf("bigint")
        @giving_memory_back
        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = self._counter()
            for texts in batches:
                counts = counter.counts(texts)
                yield pa.array(counts + (counts > 0), pa.int64())

        return token_count(_sanitize_utf8(text))

    def ids(self, text: Column) -> Column:
        """Return each text's token IDs."""

        @arrow_udf("array<int>")
        @giving_memory_back
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(self._ranks.value)
            for texts in batches:
                segments, offsets = dictionary_encode_segments(texts)
                ids = concat_selected_lists(
                    encoder.tokens(segments.dictionary), segments.indices, offsets
                )
                offsets = ids.offsets.to_numpy()
                needs_eot = np.diff(offsets, prepend=0) > 0
                tokens = np.insert(
                    ids.values.to_numpy(), offsets[needs_eot], self.end_of_text
                )
                yield pa.ListArray.from_arrays(
                    offsets + np.cumsum(needs_eot, dtype=np.int32), tokens
                )

        return token_ids(_sanitize_utf8(text))


def _sanitize_utf8(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))
