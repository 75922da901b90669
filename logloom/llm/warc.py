"""Write pages to WARC archives with deduplicated payloads, and read archives into a DataFrame."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import warc_records
from logloom.llm.tasks import Columns, rows_to_columns, map_batches, map_rows
from logloom.llm.warc_records import Record, sha1_digest, parse_header_int
from logloom.operators.joins import LookupTable
from logloom.scratch import workspace
from logloom.sources.filesystem import SUCCESS_MARKER, Folder
from logloom.sources.task_files import open_file, publish_file

RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, url string, date string,"
    " page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string,"
    " problem string"
)

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1 << 10


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>"


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is a different page."""
    digest = sha1_digest(payload)
    is_revisit = original is not None and original["page_id"] != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    block = _HTTP_HEADER_TEMPLATE % len(payload)
    if not is_revisit:
        return warc_records.compress_record(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return warc_records.compress_record(headers | revisit_headers, block)


def write_archives(
    pages_df: DataFrame,
    path: str,
    *,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``pages_df`` (page_id, url, html) and return the record count.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits. Rows that tie for that id are all responses,
    and null ids sort lowest. Null html is treated as empty, a null url becomes ``about:blank``,
    and spaces and control characters in urls are percent-encoded. Other columns are ignored. The
    output folder must not exist yet; each non-empty partition is streamed to one file.
    """
    spark = pages_df.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(folder.path)
    output_path = folder.path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        count = 0
        with publish_file(
            output_path, f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        ) as stream:
            for batch in chain([first_batch], batches):
                for row in zip(*batch.columns):
                    stream.write(
                        _build_page_record(date, *(value.as_py() for value in row))
                    )
                count += len(batch)
        yield [[count]]

    hashed_df = pages_df.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicate_payloads_df = (
        hashed_df.filter(F.length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    with workspace(spark) as scratch:
        records_df = LookupTable(
            scratch.table(duplicate_payloads_df), ["content"]
        ).attach(hashed_df)
        records_df = records_df.select("page_id", "url", "payload", "original")
        counts_df = scratch.table(
            map_batches(records_df, write_partition, "records bigint")
        )
        folder.write_text(SUCCESS_MARKER)
        return counts_df.agg(F.sum("records")).first()[0] or 0


def _record_to_row(path: str, record: Record) -> tuple:
    get_header = record.headers.get
    content_length = parse_header_int(record.http_headers.get("content-length"))
    return (
        path,
        record.offset,
        get_header("warc-type"),
        get_header("warc-record-id"),
        get_header("warc-target-uri"),
        get_header("warc-date"),
        parse_header_int(get_header("page-id")),
        parse_header_int(get_header("refers-to-page-id")),
        content_length if record.payload is None else len(record.payload),
        get_header("warc-payload-digest"),
        record.problem,
    )


def read_archives(
    spark: SparkSession, path: str, *, with_payload: bool = True, strict: bool = True
) -> DataFrame:
    """Read all ``*.warc.gz`` files in a folder as ``RECORD_SCHEMA``, optionally with ``payload``.

    Each file is streamed by one task, and every digest is verified. Revisit records have no
    payload, but report the size and digest of the original. Corrupt records fail the job if
    ``strict``; otherwise they are returned as rows with ``problem`` set.
    """

    def read_file(file_path: str) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        with open_file(file_path) as stream:
            for record in warc_records.read_records(stream):
                if strict and record.problem:
                    raise ValueError(
                        f"{file_path}, byte {record.offset}: {record.problem}"
                    )
                row = _record_to_row(file_path, record)
                rows.append((*row, record.payload) if with_payload else row)
                buffered_bytes += _ROW_BYTES + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
        yield rows_to_columns(rows)

    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    schema = f"{RECORD_SCHEMA}, payload binary" if with_payload else RECORD_SCHEMA
    return map_rows(files_df.select("path"), read_file, schema)
