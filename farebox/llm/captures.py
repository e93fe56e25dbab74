"""Build and assemble WARC captures: the request, response and metadata records of one fetch."""

from __future__ import annotations

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    count,
    expr,
    get,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    transform,
    translate,
    when,
)

from farebox.llm.frames import to_utf8_bytes
from farebox.llm.warc import to_warc_records
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize

# Result records hold the fetched content; companion records describe the fetch.
RESULT_RECORD_TYPES = ("response", "revisit", "resource")
COMPANION_RECORD_TYPES = ("request", "metadata")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTML_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def hex_to_base32(digest: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to RFC 4648 base32, the encoding used in WARC files."""

    def to_base32hex(hex_str: Column) -> Column:
        chunks = (
            conv(substring(hex_str, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return concat(*(lpad(chunk, 8, "0") for chunk in chunks))

    base32hex_alphabet = (string.digits + string.ascii_uppercase)[:32]
    # Bind the digest to a lambda variable so it is evaluated once rather than once per chunk.
    base32hex = transform(array(digest), to_base32hex)[0]
    return translate(base32hex, base32hex_alphabet, string.ascii_uppercase + "234567")


def record_id(namespace: str, page_id: Column) -> Column:
    """Build a deterministic record id for a page, stable across runs and retries."""
    digest = md5(concat(lit(f"{namespace} "), page_id.cast("string")))
    return regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.+)", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build WARC records for pages (`page_id`, `url`, `html`), deduplicating payloads.

    Among pages with identical payloads of at least `min_revisit_bytes`, the smallest id becomes a
    response and the rest become revisits of it. Each page gets a metadata record with `page-id`.

    Null HTML is treated as empty and a null URL is omitted. Rows with a null id are dropped. Rows
    that share an id are written under the same record id. Other columns are ignored.
    """
    pages = pages.where("page_id IS NOT NULL").select(
        "page_id", "url", to_utf8_bytes("html")
    )
    pages = pages.withColumn("sha1", sha1("html"))
    dedup_candidates = pages.where(length("html") >= min_revisit_bytes)
    digests = materialize(dedup_candidates.select("page_id", "sha1"))
    originals = (
        digests.groupBy("sha1")
        .agg(F.min("page_id").alias("first"))
        .where(count("*") > 1)
    )
    revisits = (
        lookup(digests, originals, "sha1", "inner").where("page_id <> first").distinct()
    )

    page_id = col("page_id")
    is_revisit = col("first").isNotNull()
    common_cols = (
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
    )
    results = pages.join(materialize(revisits), ["page_id", "sha1"], "left").select(
        *common_cols,
        when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        record_id("result", page_id).alias("record_id"),
        record_id("result", col("first")).alias("refers_to"),
        when(is_revisit, REVISIT_PROFILE).alias("profile"),
        concat(lit("sha1:"), hex_to_base32(col("sha1"))).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        lit(HTML_HEAD).alias("http_head"),
        when(~is_revisit, col("html")).alias("payload"),
    )
    metadata = pages.select(
        *common_cols,
        lit("metadata").alias("warc_type"),
        record_id("metadata", page_id).alias("record_id"),
        array(record_id("result", page_id)).alias("concurrent_to"),
        lit("application/warc-fields").alias("content_type"),
        concat(lit("page-id: "), page_id, lit("\r\n")).alias("payload"),
    )
    return to_warc_records(results).union(to_warc_records(metadata))


def _link_capture_records(records: DataFrame) -> DataFrame:
    """Return (`capture_id`, `record_id`) for each result and companion that share a join key.

    A record's keys are its own id and its `concurrent_to` ids, so either record may reference the
    other, or both a third. If several results reference one companion, it is linked to all of them,
    and records connected only through that companion are assigned to the smallest `capture_id`.
    """
    key_expr = (
        "explode(array_prepend(coalesce(concurrent_to, array()), record_id)) AS name"
    )
    results = records.where(col("warc_type").isin(*RESULT_RECORD_TYPES))
    results = results.selectExpr("record_id AS capture_id", key_expr)
    companions = records.where(col("warc_type").isin(*COMPANION_RECORD_TYPES))
    owner_id = expr(
        "min_by(capture_id, struct(capture_id <> name, capture_id)) AS capture_id"
    )
    owners = results.groupBy("name").agg(owner_id)
    inbound_links = lookup(
        companions.selectExpr("record_id", key_expr), owners, "name", "inner"
    )
    outbound_links = results.where("name <> capture_id").toDF("capture_id", "record_id")
    return (
        inbound_links.select(*outbound_links.columns).union(outbound_links).distinct()
    )


def assemble_captures(records: DataFrame, max_companions: int = 1024) -> DataFrame:
    """Group records into one nested row per capture, even if they span several archives.

    `records` requires `warc_type`, `record_id` and `concurrent_to`. It is scanned several times, so
    persist parsed archives first. Returns `capture_id`, `part`, `n_parts`, the `response` (or
    revisit or resource) and the `requests` and `metadata` arrays sorted by record id. Each record
    keeps all its columns. A capture is part 0 of 1 unless it has more than roughly `max_companions`
    companion records, in which case it is split into parts and only the first has a `response`.

    An unmatched companion becomes its own capture with a null `response`. Records are deduplicated
    by id, keeping the maximum by struct ordering. Records with a null id and other record types,
    such as warcinfo, are dropped.
    """
    records = records.where(col("record_id").isNotNull())
    nested = records.select("record_id", "warc_type", struct("*").alias("record"))

    def deduplicate(types: tuple[str, ...]) -> DataFrame:
        filtered = nested.where(col("warc_type").isin(*types))
        return filtered.groupBy("record_id").agg(F.max("record").alias("record"))

    links = materialize(_link_capture_records(records))
    n_parts = expr(f"ceil(count(*) / {max_companions}) AS n_parts")
    oversized = materialize(
        links.groupBy("capture_id").agg(n_parts).where("n_parts > 1")
    )
    links = lookup(links, oversized, "capture_id")
    companions = lookup(
        links, deduplicate(COMPANION_RECORD_TYPES), "record_id", "right"
    ).selectExpr(
        "coalesce(capture_id, record_id) AS capture_id",
        "coalesce(pmod(xxhash64(record_id), n_parts), 0) AS part",
        "record_id",
        "record",
    )
    results = deduplicate(RESULT_RECORD_TYPES).selectExpr(
        "record_id AS capture_id", "0L", "record_id", "record"
    )
    all_parts = oversized.selectExpr("*", "explode(sequence(0L, n_parts - 1)) AS part")
    capture_records = companions.union(results).unionByName(
        all_parts, allowMissingColumns=True
    )

    grouped = capture_records.groupBy("capture_id", "part").agg(
        expr("coalesce(max(n_parts), 1) AS n_parts"),
        expr("sort_array(collect_list(struct(record_id, record))).record AS records"),
    )

    def filter_by_type(*types: str) -> Column:
        return F.filter("records", lambda record: record.warc_type.isin(*types))

    return grouped.select(
        "capture_id",
        "part",
        "n_parts",
        get(filter_by_type(*RESULT_RECORD_TYPES), 0).alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
    )


def list_archived_pages(records: DataFrame) -> DataFrame:
    """List the pages in archives built with `build_page_records` by assembling their captures.

    Returns `page_id`, `payload_bytes` and `payload_digest` (computed from the stored payload, or
    from the original response for a revisit), `record_type`, the page a revisit `refers_to`, and
    the nested `response`, `requests` and `metadata`, with sizes and digests in place of payloads.

    Duplicate and irregular records are handled as in `assemble_captures`: if different pages share
    an id, a revisit takes precedence over a response, with ties broken by the greatest URL, size
    and digest. The arrays cover only the first of `n_parts`, and `page_id` is null if that part has
    no page metadata. Empty input produces an empty result.
    """
    page_id = (
        r"try_cast(regexp_extract(string(payload), 'page-id: (-?\\d+)') AS bigint)"
    )
    summaries = records.select(
        "warc_type",
        "record_id",
        "concurrent_to",
        "refers_to",
        "target_uri",
        length("payload").cast("bigint").alias("bytes"),
        when(expr("warc_type = 'response'"), hex_to_base32(sha1("payload"))).alias(
            "digest"
        ),
        expr(f"IF(warc_type = 'metadata', {page_id}, NULL) AS page_id"),
    )
    captures = materialize(
        assemble_captures(materialize(summaries))
        .where("response IS NOT NULL")
        .withColumn("page_id", expr("array_min(metadata.page_id)"))
    )
    originals = captures.where("response.warc_type = 'response'").selectExpr(
        "capture_id AS original",
        "page_id AS refers_to",
        "response.bytes",
        "response.digest",
    )
    revisits = captures.where("response.warc_type = 'revisit'")
    revisits = revisits.selectExpr("capture_id", "response.refers_to AS original")
    return captures.join(
        lookup(revisits, originals, "original"), "capture_id", "left"
    ).selectExpr(
        "page_id",
        "coalesce(bytes, response.bytes) AS payload_bytes",
        "coalesce(digest, response.digest) AS payload_digest",
        "response.warc_type AS record_type",
        "refers_to",
        "response",
        "requests",
        "metadata",
        "n_parts",
    )
