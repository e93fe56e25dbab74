"""Test benchmark overlap detection against SQL and pure-Python reference implementations."""

import random
import re

import duckdb
import pytest

from farebox.llm import decontamination, queries
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LOWER_ASCII,
    create_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.steps import watching
from tests.support import assert_same_rows, rows

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of these twelve made-up words comes first in Ünder tests?"
BENCHMARK = [
    *(
        (10, QUESTION),
        (9, QUESTION.upper()),
        (9, "short one"),
        (9, "short one"),
        (None, "Lone"),
    ),
    *((4, None), (5, "?!"), (6, generate_text(6, 30))),
]
DOCS = [
    *((-1, None), (-2, ""), (-3, f"Before. {QUESTION} After."), (-4, QUESTION[:40])),
    *(
        (-5, "SHORT...one, lone; alone"),
        (-6, "short"),
        (-7, "one"),
        (-8, QUESTION.lower()),
    ),
    (-9, f"{generate_text(1, 120_000)} {generate_text(6, 30)}"),
]


def test_overlap_matches_reference_sql(spark, data_dir, tmp_path):
    docs = DOCS[:-1] + read_sample_rows(data_dir, "documents", "doc_id", "text")
    items = BENCHMARK + read_sample_rows(data_dir, "benchmark", "item_id", "text")
    tables = {
        "documents": create_df(spark, DOCUMENT_SCHEMA, docs),
        "benchmark": create_df(spark, ITEM_SCHEMA, items),
    }
    conn = duckdb.connect()
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
        conn.execute(
            f"CREATE VIEW {name} AS FROM '{tmp_path}/{name}.parquet/*.parquet'"
        )
    expected = conn.execute(queries.expected_sql()["benchmark_overlap"]).fetchall()
    assert_same_rows(rows(queries.benchmark_overlap(spark, str(tmp_path))), expected)
    assert sum(contaminated for *_, contaminated in expected) > 3


@pytest.mark.parametrize("max_bytes", [1 << 20, 4000], ids=["one broadcast", "several"])
def test_overlaps_report_item_ids_and_word_spans(spark, max_bytes):
    docs = create_df(spark, DOCUMENT_SCHEMA, DOCS)
    benchmark = create_df(spark, ITEM_SCHEMA, BENCHMARK)
    actual = decontamination.find_overlaps(
        docs, benchmark, max_broadcast_bytes=max_bytes
    )
    assert sorted(rows(actual.where("n_hit > 0"), "doc_id", "items", "hit_words")) == [
        (-9, ["6"], [(120_000, 120_030)]),
        (-8, ["10", "9"], [(0, 10)]),
        (-5, ["", "9"], [(0, 3)]),
        (-3, ["10", "9"], [(1, 13)]),
    ]


def reference_overlap(text, items, ngram_size):
    """Return the word count, matched word count and matched item IDs by brute-force n-gram search."""

    def tokenize(text):
        return re.findall(decontamination.WORD, (text or "").translate(LOWER_ASCII))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for ngram in (
            item_words[n : n + ngram_size]
            for n in range(max(len(item_words) - ngram_size + 1, 1))
        ):
            for start in range(len(words)):
                if ngram and words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(str(item_id))
    return len(words), len(matched_positions), ",".join(sorted(matched_ids))


@pytest.mark.parametrize("max_bytes", [1 << 20, 5000], ids=["one broadcast", "several"])
def test_random_overlaps_match_reference_without_materializing_text(
    strained, max_bytes
):
    rng = random.Random(0)

    def make_random_text(n_words):
        return "".join(
            rng.choice("abAéÉ7") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [(n, make_random_text(3 + n % 5)) for n in range(25)] + [(25, None)]
    input_rows = [(n % 90, make_random_text(n % 40)) for n in range(120)] * 2 + [
        (200, None)
    ]
    docs = create_df(strained, DOCUMENT_SCHEMA, input_rows)
    benchmark = create_df(strained, ITEM_SCHEMA, items)
    with watching(lambda step: step.columns) as written_columns:
        actual = decontamination.find_overlaps(docs, benchmark, 4, max_bytes)
    actual = actual.selectExpr("doc_id", "n_words", "n_hit", "array_join(items, ',')")
    assert_same_rows(
        rows(actual),
        [(doc_id, *reference_overlap(text, items, 4)) for doc_id, text in input_rows],
    )
    assert not any("doc" in columns for columns in written_columns)


def test_removes_contaminated_documents_or_spans_per_row(spark):
    input_rows = [*DOCS[:5], DOCS[3], (None, "clean")]
    docs = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, input_rows), "finding doc"
    )
    benchmark = add_conflicting_columns(
        create_df(spark, ITEM_SCHEMA, BENCHMARK), "item words"
    )
    clean_rows = [
        (*row, "clash", "clash") for row in input_rows if row[0] not in (-3, -5)
    ]
    redacted_rows = [
        (-3, "Before. ? After.", "clash", "clash"),
        (-5, "; alone", "clash", "clash"),
    ]
    assert_same_rows(rows(decontamination.decontaminate(docs, benchmark)), clean_rows)
    assert_same_rows(
        rows(decontamination.decontaminate(docs, benchmark, "spans")),
        clean_rows + redacted_rows,
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs = create_df(spark, DOCUMENT_SCHEMA, DOCS[:5])
    benchmark = create_df(spark, ITEM_SCHEMA, BENCHMARK)
    assert (
        decontamination.decontaminate(docs, create_df(spark, ITEM_SCHEMA, [])).count()
        == 5
    )
    assert decontamination.find_overlaps(
        create_df(spark, DOCUMENT_SCHEMA, []), benchmark
    ).isEmpty()
