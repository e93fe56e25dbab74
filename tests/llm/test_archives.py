"""Round-trip and hand-written test cases for WARC I/O. All records, valid or corrupt, are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from farebox.llm import captures, warc
from tests.llm.support import create_df, add_conflicting_columns
from tests.support import assert_same_rows, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
LINKED_RECORD_SCHEMA = "warc_type string, record_id string, concurrent_to array<string>"
NOON = datetime(2024, 1, 2, 12, tzinfo=UTC)
NESTED_WARC_PAYLOAD = (
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
)


def round_trip(spark, records, output_dir):
    warc.write_archives(records, str(output_dir))
    return warc.read_archives(spark, str(output_dir))


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"\0",
        b"\xff",
        NESTED_WARC_PAYLOAD.encode(),
    ]
    payloads = [b"".join(rng.choices(fragments, k=n % 7)) for n in range(300)]
    input_rows = [("resource", str(n), payload) for n, payload in enumerate(payloads)]
    records = spark.createDataFrame(
        input_rows, "warc_type string, record_id string, payload binary"
    )
    actual = round_trip(spark, records.coalesce(2), tmp_path / "out")
    assert_same_rows(
        rows(actual, *records.columns, "truncated"),
        [(*row, False) for row in input_rows],
    )

    files = list((tmp_path / "out").glob("*.warc.gz"))
    members = [
        member for file in files for member in iter_gzip_members(file.read_bytes())
    ]
    assert len(files) == 2 and len(members) == 300
    empty_record = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: 0\r\nContent-Length: 0"
    )
    assert empty_record + b"\r\n" * 4 in members


def test_recovers_records_from_third_party_and_corrupt_files(spark, tmp_path):
    archive = (
        b"WARC/1.0\r\nwarc-type: request\r\nWARC-Concurrent-To: <a>\r\nWARC-Concurrent-To: <b>\r\n"
        b"X-Note: kept\r\nContent-Type: application/http\r\nContent-Length: 9\r\n\r\n"
        b"GET\r\n\r\nhi\r\n\r\nstray bytes\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 99\r\n\r\ncut off"
    )
    (tmp_path / "plain.warc").write_bytes(archive)
    (tmp_path / "zipped.warc.gz").write_bytes(gzip.compress(archive))
    columns = (
        "warc_type",
        "concurrent_to",
        "other_fields",
        "http_head",
        "payload",
        "truncated",
    )
    assert sorted(rows(warc.read_archives(spark, str(tmp_path)), *columns)) == [
        *[("request", ["<a>", "<b>"], ["X-Note: kept"], b"GET\r\n\r\n", b"hi", False)]
        * 2,
        *[("resource", [], [], None, b"cut off", True)] * 2,
    ]


@pytest.mark.parametrize(
    "kept", [0.5, 0.001], ids=["in its block", "in its gzip header"]
)
def test_truncated_gzip_file_yields_its_complete_records(spark, tmp_path, kept):
    payload = "\n".join(str(n**3) for n in range(3000)).encode()
    record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        len(payload),
        payload,
    )
    member = gzip.compress(record)
    # The third record is deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        2 * member + member[: int(kept * len(member))]
    )
    actual = rows(warc.read_archives(spark, str(tmp_path)), "payload", "truncated")
    assert actual[:2] == [(payload, False)] * 2 and len(actual) == 2 + (kept == 0.5)
    assert all(
        truncated and payload.startswith(prefix) for prefix, truncated in actual[2:]
    )


def test_uncompressed_file_streams_in_order_with_small_splits(
    spark, configure, tmp_path
):
    payloads = [NESTED_WARC_PAYLOAD.encode() * (n % 5) for n in range(200)]
    template = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        b"".join(template % (len(payload), payload) for payload in payloads)
    )
    configure({"spark.sql.files.maxPartitionBytes": 999})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    actual = rows(warc.read_archives(spark, str(tmp_path)), "payload", "truncated")
    assert actual == [(payload, False) for payload in payloads]


def test_duplicate_page_ids_keep_greatest_url_then_largest_payload(spark):
    input_rows = [
        (1, "http://a", "long"),
        (1, "http://b", "b"),
        (2, None, "z"),
        (2, None, "aa"),
    ]
    actual = captures.list_archived_pages(
        captures.build_page_records(create_df(spark, PAGE_SCHEMA, input_rows), NOON)
    )
    assert dict(rows(actual, "page_id", "payload_bytes")) == {1: 1, 2: 2}


def test_duplicate_payloads_become_revisit_records(spark, tmp_path):
    large_html = "é" * 9_000_000
    html_by_id = {
        5: "<p>𝒜",
        -2: "<p>𝒜",
        9: "<p>𝒜",
        3: None,
        4: "",
        6: NESTED_WARC_PAYLOAD,
        7: large_html,
    }
    input_rows = [
        (page_id, "http://a/\r\nWARC-Type: x", html)
        for page_id, html in html_by_id.items()
    ]
    pages = create_df(
        spark,
        PAGE_SCHEMA,
        [*input_rows[:-1], (7, None, large_html), input_rows[0], (None, None, "no id")],
    )
    records = captures.build_page_records(
        add_conflicting_columns(pages, "sha1 first payload"), NOON
    )
    actual = captures.list_archived_pages(round_trip(spark, records, tmp_path / "out"))

    expected, original_ids = [], {5: -2, 9: -2, 4: 3}
    for page_id, html in html_by_id.items():
        payload = (html or "").encode()
        warc_type = "revisit" if page_id in original_ids else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, len(payload), digest, warc_type, original_ids.get(page_id))
        )
    assert_same_rows(rows(actual, *actual.columns[:5]), expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages = create_df(
        spark,
        PAGE_SCHEMA,
        [(n, None, html) for n, html in enumerate(["a", "a", "ab", "ab"])],
    )
    records = captures.build_page_records(pages, NOON, min_revisit_bytes=2)
    revisits = records.where("warc_type = 'revisit'")
    assert rows(revisits, "date", "payload") == [("2024-01-02T12:00:00Z", None)]


def test_groups_records_linked_in_either_direction(spark):
    input_rows = [
        *(
            ("response", "a", None),
            ("request", "a1", ["a"]),
            ("metadata", "a2", ["a", "a1"]),
        ),
        *(
            ("revisit", "b", ["b1"]),
            ("request", "b1", []),
            ("metadata", "b2", ["b1", None]),
        ),
        *(
            ("response", "c", ["gone"]),
            ("response", "c", ["gone"]),
            ("request", "lost", ["d"]),
        ),
        *(
            ("warcinfo", "info", None),
            ("response", None, None),
            (None, "untyped", ["a"]),
        ),
        *(
            ("response", "hot", []),
            *(("metadata", f"hot{n}", ["hot"]) for n in range(100)),
        ),
    ]
    records = add_conflicting_columns(
        spark.createDataFrame(input_rows, LINKED_RECORD_SCHEMA),
        "capture_id record part count",
    )
    nested_columns = ("response.record_id", "requests.record_id", "metadata.record_id")
    actual = rows(
        captures.assemble_captures(records.coalesce(2), max_companions=10),
        "capture_id",
        *nested_columns,
    )
    assert sorted(row for row in actual if row[0] != "hot") == [
        ("a", "a", ["a1"], ["a2"]),
        ("b", "b", ["b1"], ["b2"]),
        ("c", "c", [], []),
        ("lost", None, ["lost"], []),
    ]
    parts = [
        (response, len(metadata))
        for capture_id, response, _, metadata in actual
        if capture_id == "hot"
    ]
    assert (
        sum(size for _, size in parts) == 100 and max(size for _, size in parts) <= 20
    )
    assert [response for response, _ in parts].count("hot") == 1


def reference_captures(records):
    """Return the companion record IDs of each capture, using brute-force matching."""
    results = {
        record_id: {record_id, *refs}
        for warc_type, record_id, refs in records
        if warc_type in captures.RESULT_RECORD_TYPES
    }
    companions_by_capture = {record_id: set() for record_id in results}
    for warc_type, record_id, refs in records:
        if warc_type in captures.COMPANION_RECORD_TYPES:
            capture_ids = {
                result_id
                for result_id, linked_ids in results.items()
                if record_id in linked_ids
            }
            for ref in refs:
                referrers = sorted(
                    result_id
                    for result_id, linked_ids in results.items()
                    if ref in linked_ids
                )
                capture_ids.update([ref] if ref in results else referrers[:1])
            for capture_id in capture_ids or {record_id}:
                companions_by_capture.setdefault(capture_id, set()).add(record_id)
    return companions_by_capture


def test_random_captures_match_reference_and_have_numbered_parts(spark):
    rng = random.Random(0)
    record_ids = [f"r{n}" for n in range(400)]
    warc_types = [
        *captures.RESULT_RECORD_TYPES,
        *captures.COMPANION_RECORD_TYPES * 3,
        "warcinfo",
    ]
    targets = record_ids + record_ids[:1] * 200
    input_rows = [("response", record_ids[0], [])]
    input_rows += [
        (rng.choice(warc_types), record_ids[n], rng.sample(targets, n % 3))
        for n in range(1, 350)
    ]
    records = spark.createDataFrame(
        input_rows + input_rows[:20], LINKED_RECORD_SCHEMA
    ).coalesce(2)
    actual = defaultdict(list)
    for row in (
        captures.assemble_captures(records, max_companions=2).orderBy("part").collect()
    ):
        actual[row.capture_id].append(row)

    expected = reference_captures(input_rows)
    assert actual.keys() == expected.keys() and len(actual[record_ids[0]]) > 10
    for capture_id, parts in actual.items():
        companion_ids = [
            record.record_id
            for part in parts
            for record in part.requests + part.metadata
        ]
        assert sorted(companion_ids) == sorted(expected[capture_id])
        assert [part.part for part in parts] == list(range(len(parts)))
        assert {part.n_parts for part in parts} == {len(parts)}
        assert not any(part.response for part in parts[1:])


def test_empty_input_produces_no_captures(spark, tmp_path):
    records = captures.build_page_records(create_df(spark, PAGE_SCHEMA, []), NOON)
    assert captures.list_archived_pages(
        round_trip(spark, records, tmp_path / "out")
    ).isEmpty()
