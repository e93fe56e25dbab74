"""Split texts at guaranteed BPE token boundaries, so each distinct segment is encoded only once."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

# There is always a token boundary between an ASCII letter and one of these characters.
WORD_TERMINATORS = ".,;:!?\n"

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_WORD_TERMINATOR = bytes(np.isin(_BYTES, list(WORD_TERMINATORS.encode())))
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = bytes(np.isin(_BYTES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))


def get_bytes_and_offsets(
    strings: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each string's start offset, plus a final end offset."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), bool)


def is_space_prefixed_word(segments: pa.LargeStringArray) -> np.ndarray:
    """Flag segments made of one space followed by text guaranteed to contain no whitespace.

    Segments must be non-empty.
    """
    data, offsets = get_bytes_and_offsets(segments)
    is_space_prefixed = (data[offsets[:-1]] == ord(" ")) & (np.diff(offsets) > 1)
    maybe_whitespace = _byte_mask(data, _MAY_BEGIN_SPACE)
    maybe_whitespace[offsets[:-1]] = False
    is_space_prefixed[
        np.searchsorted(offsets, np.flatnonzero(maybe_whitespace)) - 1
    ] = False
    return is_space_prefixed


def split_segments(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split non-null texts into segments.

    Returns all segments and the index of each text's first segment, plus a final end index.
    """
    data, offsets = get_bytes_and_offsets(texts.cast(pa.large_string()))
    terminators = np.flatnonzero(_byte_mask(data, _IS_WORD_TERMINATOR))
    is_boundary = np.zeros(len(data) + 1, bool)
    # A space followed by non-whitespace starts a word regardless of context.
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_byte_mask(data[1:], _MAY_BEGIN_SPACE)
    for positions in (offsets, terminators[_IS_LETTER[data[terminators - 1]]]):
        is_boundary[positions] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, offsets)


def dictionary_encode_segments(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the result of `split_segments` with the segments dictionary-encoded."""
    segments, offsets = split_segments(texts)
    return segments.dictionary_encode(), offsets


def concat_selected_lists(
    lists: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """For each i, concatenate the lists selected by `indices[offsets[i]:offsets[i+1]]`."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)
