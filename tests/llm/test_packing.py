"""Test best-fit packing against brute force, and packed sequences against document tokens."""

import base64
import os
from collections import defaultdict
from itertools import combinations, product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import packing, queries, tokens
from farebox.llm.stretches import concat_selected_lists, dictionary_encode_segments
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    replace_random_words,
    create_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows

DOCUMENT_WITH_SOURCE_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"
ITEM_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"
LABEL = st.sampled_from([None, *range(6)])


def reference_bin_packing(pieces, capacity):
    """Yield the bin ID and offset for each (size, source, cluster) using brute-force best fit."""
    bins = []
    for size, source, cluster in pieces:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate([*bins, []])
            if sum(item[0] for item in bin_items) + size <= capacity
            and (source is None or source not in [item[1] for item in bin_items])
            and (cluster is None or cluster not in [item[2] for item in bin_items])
        ]
        negated_offset, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        yield bin_id, -negated_offset


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(1, 10), LABEL, LABEL), min_size=1, max_size=40))
def test_best_fit_selects_tightest_compatible_bin(pieces):
    assert list(packing.best_fit(*zip(*pieces), 10)) == list(
        reference_bin_packing(pieces, 10)
    )


def test_skewed_source_and_cluster_pack_densely_without_conflicts(spark):
    items = [
        (
            n,
            1 + n * 7919 % 150,
            "hot" if n % 3 == 0 else str(n % 20),
            -1 if n % 3 == 1 else n,
        )
        for n in range(3000)
    ]
    assignments_df = packing.assign_bins(
        create_df(spark, ITEM_SCHEMA, items), capacity=100, shard_pieces=500
    )
    bins = defaultdict(list)
    lengths = defaultdict(int)
    for piece in sorted(assignments_df.collect(), key=lambda piece: piece.bin_offset):
        assert piece.bin_offset == sum(item.n_tokens for item in bins[piece.bin_id])
        assert piece.bin_offset + piece.n_tokens <= 100
        bins[piece.bin_id].append(piece)
        lengths[piece.doc_id] += piece.n_tokens
    assert lengths == {doc_id: length for doc_id, length, _, _ in items}
    for bin_items in bins.values():
        assert len({item.source for item in bin_items}) == len(bin_items)
        assert len({item.cluster for item in bin_items}) == len(bin_items)
    assert sum(lengths.values()) / (100 * len(bins)) > 0.9


def build_reference_encoder():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_whitespace_tokenization_matches_reference_without_lookahead(tokenizer):
    reference_encoder = build_reference_encoder()
    encoder = tokens._Encoder(tokenizer._ranks.value)
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in product(" \n\xa0\x1cs'.—", repeat=n)
    ]
    texts += [f" a {chr(code)}{chr(code)}b {chr(code)}" for code in range(0x3100)]
    segments, offsets = dictionary_encode_segments(pa.array(texts))
    token_ids = concat_selected_lists(
        encoder.tokens(segments.dictionary), segments.indices, offsets
    )
    assert token_ids.to_pylist() == list(map(reference_encoder.encode_ordinary, texts))
    assert "(?" not in encoder._encoding._pat_str


def test_sequences_contain_all_document_tokens_exactly_once(spark, data_dir, tokenizer):
    oversized_text = " " * 1_100_000 + "x" * 20_000
    texts = [
        None,
        "",
        oversized_text,
        "same",
        "same",
        " it's  a\xa0 \n\n b!\x1c 𝒜\t",
        generate_text(0, 3000),
    ]
    texts += [
        " ",
        "a.\n\nb,c  d ",
        "ab" * 10_000,
        " " * 20_000 + "x",
        "a " + "xyz" * 25_000,
    ]
    texts += [text for (text,) in read_sample_rows(data_dir, "documents", "text")[:40]]
    input_rows = [
        (n, text, None if n < 5 else str(n % 3)) for n, text in enumerate(texts)
    ]
    docs_df = create_df(
        spark,
        DOCUMENT_WITH_SOURCE_SCHEMA,
        [*input_rows, input_rows[3], (None, "no id", "a")],
    )
    docs_df = add_conflicting_columns(docs_df, "n_tokens cluster bin_id ids")
    pieces_df = packing.pack_documents(docs_df, tokenizer, capacity=512)
    sequences = collect_by_id(packing.token_sequences(docs_df, pieces_df, tokenizer))

    tokens_by_doc, bin_by_doc = defaultdict(list), {}
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.token_start):
        tokens_from_offset = (
            sequences[piece.bin_id].tokens[piece.bin_offset :] if piece.n_tokens else []
        )
        tokens_by_doc[piece.doc_id] += tokens_from_offset[: piece.n_tokens]
        bin_by_doc[piece.doc_id] = piece.bin_id
    encoder = build_reference_encoder()
    assert bin_by_doc[0] is bin_by_doc[1] is None and bin_by_doc[3] != bin_by_doc[4]
    assert encoder.decode(tokens_by_doc[2][:-1]) == oversized_text
    for doc_id in range(3, len(texts)):
        assert tokens_by_doc[doc_id] == [
            *encoder.encode_ordinary(texts[doc_id]),
            tokenizer.end_of_text,
        ]
    assert sum(len(row.tokens) for row in sequences.values()) == sum(
        map(len, tokens_by_doc.values())
    )


def test_near_duplicates_from_different_sources_use_separate_bins(
    spark, tokenizer, tmp_path
):
    original = generate_text(0, 150)
    texts = [
        original,
        replace_random_words(original, 1, 2),
        replace_random_words(original, 2, 2),
        " ",
        " ",
        generate_text(1, 150),
    ]
    docs_df = create_df(
        spark,
        DOCUMENT_WITH_SOURCE_SCHEMA,
        [(n, text, str(n)) for n, text in enumerate(texts)],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    bin_by_doc = dict(
        rows(queries.conflict_free_packing(spark, str(tmp_path)), "doc_id", "bin_id")
    )
    assert (
        len({bin_by_doc[0], bin_by_doc[1], bin_by_doc[2]}) == 3
        and bin_by_doc[3] != bin_by_doc[4]
    )
    assert len(bin_by_doc) == len(texts) and len(set(bin_by_doc.values())) == 3


def reference_clusters(texts):
    """Return a near-duplicate cluster label for each text using all-pairs Jaccard similarity."""
    shingles = [set(zip(*(text.split()[n:] for n in range(5)))) for text in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return labels


def test_default_packing_matches_reference(spark, tokenizer, tmp_path):
    texts = [generate_text(n, 10 + n * n) for n in range(45)]
    texts += [replace_random_words(texts[10 + n % 4], n, n % 6) for n in range(40)]
    input_rows = [
        (n, text, [None, "hot", "hot", *"abcd"][n % 7]) for n, text in enumerate(texts)
    ]
    docs_df = create_df(
        spark,
        DOCUMENT_WITH_SOURCE_SCHEMA,
        [*input_rows, input_rows[0], (-1, None, "a"), (-2, "", None)],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    encoder = build_reference_encoder()
    clusters = reference_clusters(texts)
    lengths = [len(encoder.encode_ordinary(text)) + 1 for text in texts]
    pieces = [
        (doc_id, start, min(length - start, 2048))
        for doc_id, length in enumerate(lengths)
        for start in range(0, length, 2048)
    ]
    pieces.sort(key=lambda piece: -piece[2])
    assignments = reference_bin_packing(
        [(size, input_rows[n][2], clusters[n]) for n, _, size in pieces], 2048
    )
    expected = [(*piece, *assignment) for piece, assignment in zip(pieces, assignments)]
    expected += [(doc_id, 0, 0, None, None) for doc_id in (-1, -2)]
    columns = "doc_id", "token_start", "n_tokens", "bin_id", "bin_offset"
    assert_same_rows(
        rows(queries.conflict_free_packing(spark, str(tmp_path)), *columns), expected
    )
    assert len(set(clusters)) < len(texts) < len(pieces)


def test_same_source_shares_bin_when_separation_is_disabled(spark, tokenizer):
    docs_df = create_df(
        spark, DOCUMENT_WITH_SOURCE_SCHEMA, [(n, f"text {n}", "only") for n in range(5)]
    )
    pieces_df = packing.pack_documents(docs_df, tokenizer, separate_sources=False)
    assert set(rows(pieces_df, "bin_id")) == {(0,)}


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert packing.pack_documents(
        create_df(spark, DOCUMENT_WITH_SOURCE_SCHEMA, []), tokenizer
    ).isEmpty()


@pytest.mark.parametrize("bits", [1, 6, tokens.CACHE_BITS])
def test_cached_token_counts_are_exact_for_any_cache_size(tokenizer, bits):
    reference_encoder = build_reference_encoder()
    counter = tokens._CachedTokenCounter(tokens._Encoder(tokenizer._ranks.value), bits)
    texts = [
        " internationalisation"[:n] + suffix
        for n in range(21)
        for suffix in ("", "\0", "q", "é")
    ]
    texts += ["", "\0" * 9, generate_text(0, 120_000), "", generate_text(1, 500)]
    for batch in (texts, [], [""], texts[::-1], texts[::3]):
        counts = counter.counts(pa.array(batch, pa.string()))
        assert counts.tolist() == [
            len(reference_encoder.encode_ordinary(text)) for text in batch
        ]


def test_cached_words_are_not_reencoded_across_batches(tokenizer, monkeypatch):
    encoder = tokens._Encoder(tokenizer._ranks.value)
    encoded_segments = []
    original_encode = encoder.tokens

    def encode_spy(segments):
        encoded_segments.extend(segments.to_pylist())
        return original_encode(segments)

    monkeypatch.setattr(encoder, "tokens", encode_spy)
    counter = tokens._CachedTokenCounter(encoder)
    for text in (" one two one extraordinary", " two extraordinary three one"):
        counter.counts(pa.array([text]))
    assert encoded_segments == [" one", " two", " extraordinary", " three"]
