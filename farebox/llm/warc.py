"""Read and write web archives (WARC 1.1) on any file system accessible to Spark.

Each record is a row with RECORD_SCHEMA. A block of type application/http is split into `http_head`,
including its terminating blank line, and `payload`. Other blocks are stored entirely in `payload`.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    replace,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farebox.llm.parcels import Batches
from farebox.llm.texts import find_run_starts
from farebox.plans.concurrency import run_concurrently
from farebox.plans.scratch import materialize
from farebox.session import overridden
from farebox.sources.files import StoragePath

BLANK_LINE = b"\r\n\r\n"
# Header fields with a dedicated column. WARC-Concurrent-To may repeat and is handled separately.
HEADER_FIELDS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
FIELD_TO_COLUMN = {field.lower(): name for name, field in HEADER_FIELDS.items()}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "other_fields": pa.list_(pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "truncated": pa.bool_(),
    }
)
# A gzip member ends with its uncompressed length, whose last byte is zero below this size.
ZERO_ENDING_BYTES = 1 << 24
# Spark's text reader decompresses files and splits them on this byte, which ends every record.
ROW_SEPARATOR = b"\n"
BATCH_BYTES = 8 << 20
# A payload may itself contain WARC records, so files must be read from the start, not split.
FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def to_warc_records(df: DataFrame) -> DataFrame:
    """Conform `df` to RECORD_SCHEMA, filling missing columns with null and dropping extra ones."""
    df = df.withColumns(
        dict.fromkeys(set(RECORD_SCHEMA.names) - set(df.columns), lit(None))
    )
    return df.select(
        [
            col(field.name).cast(field.dataType)
            for field in from_arrow_schema(RECORD_SCHEMA)
        ]
    )


def _encode_record() -> Column:
    """Serialize a record, percent-encoding line breaks in fields to prevent header injection."""
    lines = concat(
        array(
            *(concat(lit(f"{field}: "), name) for name, field in HEADER_FIELDS.items())
        ),
        expr(
            "transform(coalesce(concurrent_to, array()), id -> 'WARC-Concurrent-To: ' || id)"
        ),
        expr("coalesce(other_fields, array())"),
    )

    def escape_newlines(line: Column) -> Column:
        return replace(replace(line, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))

    http_head, payload = (coalesce(name, lit(b"")) for name in ("http_head", "payload"))
    length_field = concat(lit("Content-Length: "), length(http_head) + length(payload))
    header = concat_ws(
        "\r\n", lit("WARC/1.1"), transform(lines, escape_newlines), length_field
    )
    return concat(
        header.cast("binary"), lit(BLANK_LINE), http_head, payload, lit(BLANK_LINE)
    )


def _gzip_without_last_byte(record: bytes) -> bytes:
    parts = [record] if len(record) < ZERO_ENDING_BYTES else [record[:-1], record[-1:]]
    return b"".join(gzip.compress(part, 1, mtime=0) for part in parts)[:-1]


def write_archives(records: DataFrame, output_dir: str) -> None:
    """Write each partition as a .warc.gz file in a new directory, compressing records separately.

    Spark's text writer commits the files, so task retries leave no partial output. It appends a
    separator to every value, set here to the zero byte that completes the gzip member.
    Null fields are omitted and a null payload is written as empty.
    """
    spark = records.sparkSession

    @arrow_udf("binary")
    def gzip_records(encoded: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip_without_last_byte(record.as_py()) for record in encoded], pa.binary()
        )

    gzip_members = to_warc_records(records).select(
        gzip_records(_encode_record()).cast("string")
    )
    gzip_members.write.text(output_dir, compression="none", lineSep="\0")
    output_path = StoragePath(spark, output_dir)
    run_concurrently(
        spark,
        (
            partial(
                (output_path / name).move_to,
                output_path / f"{name.removesuffix('.txt')}.warc.gz",
            )
            for name in output_path.names()
        ),
    )


def _parse_header(header: bytes) -> tuple[dict, int | None]:
    """Parse a WARC header into record fields and the content length of its block."""
    record = {"concurrent_to": [], "other_fields": []}
    content_length = None
    for line in header.decode(errors="replace").split("\r\n")[1:]:
        field, _, value = line.partition(":")
        field, value = field.lower(), value.strip(" \t")
        if field in FIELD_TO_COLUMN:
            record[FIELD_TO_COLUMN[field]] = value
        elif field == "warc-concurrent-to":
            record["concurrent_to"].append(value)
        elif field == "content-length" and value.isdecimal():
            content_length = int(value)
        else:
            record["other_fields"].append(line)
    return record, content_length


def _iter_records(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Yield the records of one file from consecutive byte chunks with arbitrary boundaries."""
    buffer = bytearray()

    def read_next_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def find_marker(marker: bytes) -> int:
        while (position := buffer.find(marker)) < 0 and read_next_chunk():
            pass
        return position

    while (start := find_marker(b"WARC/")) >= 0:
        del buffer[:start]
        if (end := find_marker(BLANK_LINE)) < 0:
            end = len(buffer)
        record, content_length = _parse_header(buffer[:end])
        del buffer[: end + len(BLANK_LINE)]
        while len(buffer) < (content_length or 0) and read_next_chunk():
            pass
        block = bytes(buffer[: content_length or 0])
        del buffer[: len(block)]
        record["truncated"] = len(block) != content_length
        if record.get("content_type", "").lower().startswith("application/http"):
            http_head, separator, block = block.partition(BLANK_LINE)
            record["http_head"] = http_head + separator
        yield record | {"payload": block}


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[int, bytes]]:
    """Yield (file ID, bytes) chunks, restoring the row separators removed by Spark's reader."""
    current_file_id = None
    for batch in batches:
        file_ids = batch["file"].to_numpy()
        rows = batch["data"].to_pylist()
        for start, end in pairwise([*find_run_starts(file_ids), len(rows)]):
            continuation_prefix = [b""] if file_ids[start] == current_file_id else []
            current_file_id = file_ids[start]
            yield current_file_id, ROW_SEPARATOR.join(
                continuation_prefix + rows[start:end]
            )


def _parse_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    for _, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        for record in _iter_records(map(itemgetter(1), chunks)):
            records.append(record)
            batch_bytes += len(record["payload"]) + 1024
            if batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, input_dir: str, ignore_corrupt_files: bool = True
) -> DataFrame:
    """Read records from the .warc.gz and .warc files in a directory, each file in a single task.

    Files are streamed, so a task parses one record at a time. Bytes between records are skipped,
    and a record that is incomplete or has no Content-Length is marked `truncated`. Spark would
    split uncompressed files, so they are eagerly materialized to the checkpoint directory under
    FILE_PER_TASK_CONF.

    With `ignore_corrupt_files`, a truncated or corrupt gzip file is read up to its last complete
    line. Spark cannot distinguish this from a connection failure, so disable the option to fail
    the task in both cases.
    """

    def read_records(glob_pattern: str, ignore_corrupt: bool) -> DataFrame:
        reader = spark.read.options(
            lineSep=ROW_SEPARATOR.decode(), ignoreCorruptFiles=ignore_corrupt
        )
        lines = reader.text(input_dir, pathGlobFilter=glob_pattern)
        chunks = lines.selectExpr(
            "xxhash64(_metadata.file_path) AS file", "binary(value) AS data"
        )
        return chunks.mapInArrow(_parse_batches, from_arrow_schema(RECORD_SCHEMA))

    compressed = read_records("*.warc.gz", ignore_corrupt_files)
    uncompressed = read_records("*.warc", False)
    if not uncompressed.inputFiles():
        return compressed
    with overridden(spark, FILE_PER_TASK_CONF):
        return compressed.union(materialize(uncompressed))
