"""Encoding texts as BPE tokens and decoding them, from a vocabulary in the `tokenizer.json` format.

Nothing is shuffled. A task takes its partition in blocks of a bounded size, merges each block's
distinct words together through `pair_index`, and hands their tokens back out to the texts.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, make_valid_utf8

from farebox.llm.frames import iter_text_blocks
from farebox.llm.pair_index import Merges, merge_words
from farebox.llm.stretches import (
    WORD_TERMINATORS,
    get_bytes_and_offsets,
    concat_selected_lists,
    dictionary_encode_segments,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# A block's arrays use about 20 times as much memory as its text.
BLOCK_BYTES = 8 << 20

# The two supported pre-tokenization patterns: the first keeps whitespace, the second drops it.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NON_LATIN_1_PATTERN = re.compile(r"[^\x00-\xFF]")

# In tokens, printable bytes map to their Latin-1 characters and the rest to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = sorted(set(range(256)).difference(PRINTABLE_BYTES))
BYTE_TO_UNICODE = [
    chr(byte if byte in PRINTABLE_BYTES else 0x100 + NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]


def _get_stages(config: dict | None, stages_key: str) -> list[dict]:
    return [] if config is None else config.get(stages_key, [config])


def _build_normaliser(stage: dict) -> Callable[[str], str]:
    match stage:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Match per-character lowercasing, which does not apply the final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            collapse = partial(regex.compile(r"\s+").sub, " ")
            return lambda text: (
                text if text.isprintable() and "  " not in text else collapse(text)
            )
    raise ValueError(f"unsupported normalizer {stage}")


def _get_word_pattern(stages: list[dict]) -> str:
    match stages:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPACE_PREFIXED_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == BARE_WORD_PATTERN
        ):
            return BARE_WORD_PATTERN
    raise ValueError(f"unsupported pre-tokenizer {stages}")


class Vocabulary:
    """A byte-level BPE vocabulary with an optional end-of-word suffix.

    The file is read on the driver and the vocabulary is serialised with the tasks. `path` defaults
    to DEFAULT_VOCABULARY in the directory given by the TOKENIZER_DIR environment variable.
    Unsupported settings raise ValueError. Set `special_tokens` to False to encode special token
    strings as ordinary text, which prevents documents from injecting them.
    """

    def __init__(
        self, path: str | os.PathLike | None = None, special_tokens: bool = True
    ):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config = json.loads(file.read_bytes())
        model = config["model"]
        added = config["added_tokens"]
        decoders = [
            stage["type"] for stage in _get_stages(config["decoder"], "decoders")
        ]
        if (
            model["type"] != "BPE"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or decoders not in ([], ["ByteLevel"])
            or any(
                sep in token["content"]
                for token in added
                for sep in " " + WORD_TERMINATORS
            )
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
            or any(token["normalized"] for token in added)
        ):
            raise ValueError(f"{file.name} is not a plain byte-level BPE vocabulary")

        self._normalisers = list(
            map(_build_normaliser, _get_stages(config["normalizer"], "normalizers"))
        )
        pre_tokenizers = _get_stages(config["pre_tokenizer"], "pretokenizers")
        self._word = regex.compile(_get_word_pattern(pre_tokenizers))
        self._keeps_spaces = self._word.pattern == SPACE_PREFIXED_WORD_PATTERN
        hf_tokenizer = tokenizers.Tokenizer.from_file(str(file))
        self._published = hf_tokenizer.normalizer, hf_tokenizer.pre_tokenizer
        special_ids = {token["content"]: token["id"] for token in added}
        self._specials = special_ids if special_tokens else {}
        special_patterns = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")

        ids = model["vocab"] | special_ids
        self._suffix = model.get("end_of_word_suffix") or ""
        self._inner = np.array([ids[char] for char in BYTE_TO_UNICODE], np.int32)
        self._final = np.array(
            [ids[char + self._suffix] for char in BYTE_TO_UNICODE], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = Merges(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )

        id_to_token = {token_id: token for token, token_id in ids.items()}
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        self._has_decoder = bool(decoders)
        self._names = pa.array(tokens, pa.large_binary())
        self._contents = pa.array(
            self._contents_of(tokens, special_ids), pa.large_binary()
        )

    def _contents_of(
        self, tokens: list[str | None], special_ids: dict
    ) -> Iterator[bytes | None]:
        unicode_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        for token in tokens:
            if token is None or token in special_ids:
                yield token and token.encode()
            else:
                stem = token.removesuffix(self._suffix)
                yield stem.translate(unicode_to_byte).encode("latin-1") + b" " * (
                    stem != token
                )

    def _words(self, text: str) -> list[str | int]:
        """Split a text into words and special token ids, preserving their order."""
        if not self._special.search(text):
            return self._plain_words(text)
        words = []
        for index, piece in enumerate(self._special.split(text)):
            words += [self._specials[piece]] if index % 2 else self._plain_words(piece)
        return words

    def _plain_words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize a text without special token handling.

        Libraries disagree on characters added after Unicode 3.2, so texts containing them fall
        back to the slower Hugging Face implementation.
        """
        if NON_LATIN_1_PATTERN.search(text) and "Cn" in map(
            unicodedata.ucd_3_2_0.category, text
        ):
            normaliser, pre_tokenizer = self._published
            text = text if normaliser is None else normaliser.normalize_str(text)
            return [
                text[start:end]
                for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
            ]
        for normalise in self._normalisers:
            text = normalise(text)
        if text.removeprefix(" ").isalpha():
            return [text if self._keeps_spaces else text.removeprefix(" ")]
        return self._word.findall(text)

    def _merged(self, words: list[str]) -> pa.Array:
        """Return one list of token ids per special token, followed by one per BPE-merged word."""
        data, offsets = get_bytes_and_offsets(pa.array(words, pa.large_string()))
        symbols = self._inner[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final[data[last_indices]]
        tokens, offsets = merge_words(symbols, offsets, self._merges)
        merged = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], merged.type
        )
        return pa.concat_arrays([special_ids, merged])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a block of non-null texts as lists of token ids."""
        segments, text_offsets = dictionary_encode_segments(texts)
        word_index = {
            token_id: index for index, token_id in enumerate(self._specials.values())
        }
        indices, offsets = [], [0]
        for segment in segments.dictionary.to_numpy(zero_copy_only=False):
            indices += [
                word_index.setdefault(word, len(word_index))
                for word in self._words(segment)
            ]
            offsets.append(len(indices))
        word_tokens = self._merged(list(word_index)[len(self._specials) :])
        segment_tokens = concat_selected_lists(
            word_tokens, np.array(indices, np.int32), np.array(offsets)
        )
        return concat_selected_lists(segment_tokens, segments.indices, text_offsets)

    def decode(self, ids: pa.Array, readable: bool = False) -> pa.Array:
        """Decode each list of token ids to UTF-8 bytes. See the module-level `decode`."""
        as_text = readable or self._has_decoder
        id_to_token = self._contents if as_text else self._names
        offsets = np.cumsum(np.append(0, ids.value_lengths().fill_null(0)))
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(id_to_token))
        tokens = id_to_token.take(pa.array(flat_ids, mask=is_unknown))
        if tokens.null_count:
            offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(
            token_lists, pa.scalar(b"" if as_text else b" ", pa.large_binary())
        )
        if as_text and self._suffix:
            texts = pc.if_else(
                pc.ends_with(texts, " "), pc.binary_slice(texts, 0, -1), texts
            )
        return texts.cast(pa.binary())


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int, back: bool
) -> DataFrame:
    output_types = (
        {"ids": "array<int>", "decoded": "binary"} if back else {"ids": "array<int>"}
    )
    docs = docs.drop(*output_types).withColumn(
        "text", expr("make_valid_utf8(coalesce(text, ''))")
    )

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            ids = vocabulary.encode(block["text"])
            encoded = block.append_column("ids", ids).drop_columns("text")
            yield (
                encoded.append_column("decoded", vocabulary.decode(ids))
                if back
                else encoded
            )

    columns = {
        name: lit(None).cast(data_type) for name, data_type in output_types.items()
    }
    return docs.mapInArrow(encode_blocks, docs.drop("text").withColumns(columns).schema)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace the `text` column with its token `ids`, without truncating or adding tokens.

    Null and empty texts produce empty lists, and invalid UTF-8 is replaced with U+FFFD. A text
    longer than `block_bytes` gets its own block; block size does not affect the results. When
    identical pairs overlap, the leftmost is merged. Duplicate rows are kept. Other columns pass
    through, but an existing `ids` column is overwritten. Empty input produces an empty result.
    """
    return _encode_documents(docs, vocabulary, block_bytes, back=False)


def decode(df: DataFrame, vocabulary: Vocabulary, readable: bool = False) -> DataFrame:
    """Decode `ids` into a `decoded` text column, overwriting any existing column of that name.

    If the vocabulary has no decoder, the output is the raw token strings joined by spaces. Set
    `readable` to get plain text with a space between words instead. Null and unknown ids are
    skipped, a null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids, readable)

    return df.withColumn("decoded", make_valid_utf8(decode_ids("ids").cast("string")))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Run `encode` and `decode` in one pass to show how the vocabulary transforms each text."""
    result = _encode_documents(docs, vocabulary, block_bytes, back=True)
    return result.withColumn("decoded", col("decoded").cast("string"))
