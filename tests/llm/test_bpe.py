"""Test pair-index BPE against a naive merge implementation and the published tokenizer."""

import hashlib
import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from farebox.llm import bpe, queries
from farebox.llm.pair_index import Merges, merge_words
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    create_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \n\t ",
        "It's  the SAME\r\n\r\n  same same.",
        "aaaaaaa !!!!! 0000 ....",
    ),
    *(
        "ΟΔΟΣ İstanbul e\u0301 Å 한국어 中文 🙂🙂",
        "a\xa0  b \u2003c\x1cd\x85e\0f",
        "'s 'S ''ll",
    ),
    *(
        "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
        "\u1c89\ua7cb a\u07fd\u0301",
    ),
    *("ab" * 20_000, " " * 20_000 + "x", generate_text(1, 30_000), "same", "same"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def file(request):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer vocabularies")
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def vocabulary(file):
    return bpe.Vocabulary(file)


@pytest.fixture(scope="module")
def published(file):
    return tokenizers.Tokenizer.from_file(str(file))


def encode_and_decode(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def reference_bpe_merge(word, merge_table):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merge_table)
    }
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        (_, merged), pos = min(candidates)
        word = [*word[:pos], merged, *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(10))
def test_pair_index_merge_matches_reference(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 40:
        pair = tuple(min(rng.choices(range(2 + len(pairs)), k=3)) for _ in range(2))
        pairs.setdefault(pair, 2 + len(pairs))
    merge_table = [(*pair, merged) for pair, merged in pairs.items()]
    words = [rng.choices([0, 0, 0, 1], k=rng.randint(1, 30)) for _ in range(200)]
    offsets = np.cumsum([0, *map(len, words)])
    tokens, offsets = merge_words(np.concatenate(words), offsets, Merges(merge_table))
    actual = [word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])]
    assert actual == [reference_bpe_merge(word, merge_table) for word in words]


@pytest.mark.parametrize("table", [[(3, 0, 4), (0, 1, 3)], [(0, 1, 3), (1, 2, 3)]])
def test_rejects_out_of_order_or_conflicting_merges(table):
    with pytest.raises(ValueError, match="two merges, or used before"):
        Merges(table)


TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\xa0", "'", "s", "Σ", "\u0301", "<|endoftext|>"]
)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_matches_published_tokenizer_on_arbitrary_text(vocabulary, published, texts):
    ids = vocabulary.encode(pa.array(texts))
    actual = zip(ids.to_pylist(), vocabulary.decode(ids).cast(pa.string()).to_pylist())
    assert list(actual) == [encode_and_decode(published, text) for text in texts]


@pytest.mark.parametrize("block_bytes", [50, bpe.BLOCK_BYTES])
def test_edge_case_rows_round_trip_at_any_block_size(
    spark, vocabulary, published, block_bytes
):
    records = [(index // 2 or None, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    docs = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, records), "ids decoded block"
    )
    actual = bpe.decode(bpe.encode(docs, vocabulary, block_bytes), vocabulary)
    expected = [
        (doc_id, "clash", *encode_and_decode(published, text))
        for doc_id, text in records
    ]
    assert_same_rows(rows(actual, "doc_id", "block", "ids", "decoded"), expected)


def test_readable_decode_skips_invalid_token_ids(spark, vocabulary, published):
    ids, _ = encode_and_decode(published, "un café noir")
    input_rows = [([-1, *ids, None, 10**6],), (None,), ([],)]
    actual = bpe.decode(
        spark.createDataFrame(input_rows, "ids array<int>"), vocabulary, readable=True
    )
    assert rows(actual, "decoded") == [("un café noir",), ("",), ("",)]


def test_handles_invalid_utf8_and_empty_input(spark, vocabulary, published):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).select(expr("string(X'61FF62') AS text"))
    assert rows(bpe.round_trip(docs, vocabulary)) == [
        encode_and_decode(published, "a�b")
    ]
    assert not rows(bpe.round_trip(docs.where("text = ''"), vocabulary))


def test_special_tokens_can_be_encoded_as_plain_text(file):
    tokenizer = tokenizers.Tokenizer.from_file(str(file))
    text = "a <|endoftext|> b"
    tokenizer.encode_special_tokens = True
    actual = bpe.Vocabulary(file, special_tokens=False).encode(pa.array([text]))
    assert actual.to_pylist() == [encode_and_decode(tokenizer, text)[0]]


@pytest.mark.parametrize("setting", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_tokenizer_settings(file, tmp_path, setting):
    modified_file = tmp_path / "tokenizer.json"
    modified_file.write_text(
        json.dumps(json.loads(file.read_bytes()) | {setting: {"type": "Strip"}})
    )
    with pytest.raises(ValueError):
        bpe.Vocabulary(modified_file)


@pytest.mark.parametrize("file", [bpe.DEFAULT_VOCABULARY], indirect=True)
def test_round_trip_query_digests_match_published_tokenizer(spark, data_dir, published):
    expected = []
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        ids, decoded = encode_and_decode(published, text)
        hash_inputs = " ".join(map(str, ids)).encode(), decoded.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert_same_rows(
        rows(queries.bpe_round_trip(spark, str(data_dir / "sf0.001"))), expected
    )
