"""Test the standard queries against reference SQL on the sample tables plus edge-case rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farebox.llm import queries
from tests.llm.support import replace_random_words, generate_text
from tests.support import assert_same_rows, rows

STATED_BY = {
    "quality_measures": queries.perplexity_quality,
    "identifier_counts": queries.disclosure_spans,
    "near_duplicate_groups": queries.parity_sketch_join,
    "uncontinued_conversations": queries.maximal_conversations,
    "fitting_url_rules": queries.url_verdicts,
    "repeated_bytes": queries.repeated_passages,
    "phrase_collocations": queries.phrase_collocations,
}

# All addresses, numbers and chat turns are synthetic.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \n\t",
        "One",
        "ONE",
        "a\xa0b\x1cc\x85d\ve\ff",
        "x\r\nx\nx\r\n \n \n\xa0\n\xa0",
    ),
    *(
        "𝒜é ann@example.org,bo@example.org@example.net",
        "1.2.3.4@example.org 1.2.3.4.5.6.7.8",
    ),
    *(
        "256.1.1.1.1 0000000000001.2.3.4",
        "+4111 1111 1117 and 4111-1111-1111-1111, +1 (555) 010",
    ),
    *(
        "é" * 101,
        "#*$%&|<> " * 40,
        generate_text(1, 300),
        replace_random_words(generate_text(1, 300), 0, 5),
    ),
]
URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://net/",
        "http://net",
        "http://subnet/",
        "x://A.NET/É?q#f",
    ),
    *(
        "https://a.Example.NET/en/x",
        "https://example.net/EN/",
        "https://example.net:8080/en/",
    ),
    *("https://example.com?/de/", "https://myexample.com/de/", "a://org/fr/b://net/"),
]
TURNS = [("user", "Hello"), ("assistant", "Hi"), ("user", "Bye")]
CHATS = [TURNS[:1], TURNS[:2], TURNS, TURNS, TURNS[1:], [TURNS[0], (None, None)]]
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ],
    "pages": [{"page_id": -n, "url": url} for n, url in enumerate(URLS, 1)],
    "conversations": [
        {"conv_id": -n, "turn": turn, "role": role, "text": text}
        for n, chat in enumerate(CHATS, 1)
        for turn, (role, text) in enumerate(chat)
    ],
}


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, extra_rows in EDGE_CASE_ROWS.items():
        sample_table = pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(extra_rows, sample_table.schema)]
        )
        pq.write_table(combined_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("statement", STATED_BY)
def test_query_matches_reference_on_sql_expressible_columns(spark, folder, statement):
    conn = duckdb.connect()
    for name in EDGE_CASE_ROWS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    expected = conn.sql(queries.expected_sql()[statement])
    actual_df = STATED_BY[statement](spark, folder)
    assert_same_rows(rows(actual_df, *expected.columns), expected.fetchall())
