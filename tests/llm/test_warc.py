"""Tests for WARC round trips, gzip compatibility and corruption detection."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from logloom.llm import queries
from logloom.llm.warc import read_archives, write_archives
from logloom.llm.warc_records import compress_record, read_records, sha1_digest
from logloom.sources.tables import create_literal_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, table_rows

# Synthetic test data: a payload and a URL that mimic WARC record framing.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08é"
PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (3, "http://a.example/3", "<p>same</p>"),
    (3, "http://a.example/3", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (4, None, None),
    (5, "http://a.example/a b\r\nPage-ID: 9", ""),
    (6, "http://a.example/é", FAKE_WARC_HEADER),
    (7, "http://a.example/long", generate_text(7, 100_000)),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id bigint, url string, html string")
    )


def member(payload, digest=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": digest or sha1_digest(payload),
    }
    return compress_record(headers, payload)


def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, either_scale
):
    archive_dir = tmp_path / "web archive"
    assert write_archives(create_pages_df(spark, PAGES), str(archive_dir)) == len(PAGES)
    records_df = read_archives(spark, str(archive_dir))
    response = (3, "response", None, 11, b"<p>same</p>")
    expected = [
        (1, "revisit", 3, 11, None),
        (None, "revisit", 3, 11, None),
        response,
        response,
    ]
    expected += [(4, "revisit", 5, 0, None)]
    expected += [
        (n, "response", None, len(h.encode()), h.encode()) for n, _, h in PAGES[5:]
    ]
    actual_df = records_df.select(
        "page_id", "record_type", "refers_to", "payload_bytes", "payload"
    )
    assert_same_rows(actual_df, expected)
    urls = dict(collect_rows(records_df.select("page_id", "url")))
    assert (urls[4], urls[5]) == (
        "about:blank",
        "http://a.example/a%20b%0D%0APage-ID:%209",
    )

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    original_id = records_df.filter("page_id = 3").first().record_id
    assert decompressed.count(f"WARC-Refers-To: {original_id}\r\n".encode()) == 2
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, PAGES), str(archive_dir))


def test_payloads_below_size_threshold_are_not_deduplicated(spark, tmp_path):
    write_archives(
        create_pages_df(spark, PAGES),
        path := str(tmp_path / "out"),
        revisit_from_bytes=11,
    )
    revisits_df = read_archives(spark, path).filter("record_type = 'revisit'")
    assert_same_rows(revisits_df.select("page_id"), [(1,), (None,)])


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archives(create_pages_df(spark, []), path := str(tmp_path / "out")) == 0
    )
    assert read_archives(spark, path).isEmpty()


def test_reads_gzip_members_of_varying_size_with_correct_offsets():
    payloads = [
        random.Random(size).randbytes(size) for size in (0, 1, 32_600, 32_768, 200_000)
    ]
    members = list(map(member, [*payloads, bytes(1_000_000)]))
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == [*payloads, bytes(1_000_000)]
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(6)
    ]


def make_edited_member(old, new):
    return gzip.compress(gzip.decompress(member(b"hello")).replace(old, new))


# Synthetic test data: deliberately corrupted gzip members.
CORRUPTION_CASES = {
    "block digest": make_edited_member(b"hello", b"jello"),
    "payload digest": member(b"hello", sha1_digest(b"other")),
    "does not end": make_edited_member(b"Length: 5", b"Length: 4"),
    "no valid Content-Length": make_edited_member(b"Length: 5", b"Length: x"),
    "no WARC header": gzip.compress(b"plain text"),
    "incorrect data check": member(b"hello")[:-8] + bytes(8),
}


@pytest.mark.parametrize("problem", CORRUPTION_CASES)
def test_reader_reports_corrupt_record_and_continues(problem):
    first, corrupt, last = read_records(
        io.BytesIO(member(b"a") + CORRUPTION_CASES[problem] + member(b"z"))
    )
    assert (first.payload, last.payload, last.problem) == (b"a", b"z", None)
    assert problem in corrupt.problem


def test_truncated_file_fails_in_strict_mode(spark, tmp_path):
    valid_member = member(b"a", f"sha256:{hashlib.sha256(b'a').hexdigest()}")
    (tmp_path / "cut.warc.gz").write_bytes(valid_member + member(b"z")[:-20])
    lenient_df = read_archives(spark, str(tmp_path), strict=False).select(
        "payload", "problem"
    )
    assert collect_rows(lenient_df) == [
        (b"a", None),
        (None, "unreadable member: the file ends within it"),
    ]
    with pytest.raises(PythonException, match="ends within"):
        read_archives(spark, str(tmp_path)).collect()


def test_stored_pages_round_trip(spark, data_dir):
    payloads = {
        p["page_id"]: (p["html"] or "").encode() for p in table_rows(data_dir, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(queries.archived_pages(spark, data_dir), expected)
