"""Tests for WARC format compliance, lossless round trips and header predicate pushdown.

All pages and records in this module are synthetic.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
from datetime import datetime, timezone
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from railgauge.llm import queries, warc_source
from railgauge.llm.warc import read_page_catalogue, read_warc, write_pages
from railgauge.llm.warc_source import PushdownWarcReader, WarcReader, WarcWriter
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, get_query_plan

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_RECORD = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
RANDOM_BYTES = random.Random(0).randbytes(1 << 20)


def make_warc_record(record_type, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http"
THIRD_PARTY_RECORDS = [
    make_warc_record(
        "warcinfo", b"software: test\r\n", "X-Note: one", " folded", "X-Note: two"
    ),
    make_warc_record(
        "request",
        b"GET / HTTP/1.1\r\n\r\n",
        HTTP_CONTENT_TYPE_HEADER,
        "WARC-Target-URI: http://a.example/",
    ),
    make_warc_record(
        "response",
        b"HTTP/1.1 200 OK\r\n\r\n\xff\x00",
        HTTP_CONTENT_TYPE_HEADER,
        "WARC-Target-URI: http://b.test/",
    ),
]


def compute_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_directly(reader):
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.fixture
def foreign(tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "lost-attempt.warc.gz.open").write_bytes(b"half written")
    return str(tmp_path)


@pytest.fixture
def own(tmp_path):
    """Write an archive with ``WarcWriter``: a large resource between two metadata records."""
    record_types = ["metadata", "resource", "metadata"]
    payloads = [b"first", RANDOM_BYTES, b"last"]
    writer = WarcWriter(str(tmp_path), level=2, file_bytes=1 << 30)
    writer.commit(
        [
            writer.write(
                [pa.record_batch({"record_type": record_types, "payload": payloads})]
            )
        ]
    )
    return next(tmp_path.iterdir())


def test_deduplicates_edge_case_pages_with_revisit_records(spark, frame, tmp_path):
    cases = [
        ((1, "http://a.example/", "<p>same</p>"), 7),
        ((None, "http://b.example/", "<p>same</p>"), 7),
        ((7, "http://c.example/\r\nWARC-Type: x", "<p>same</p>"), None),
        ((2, None, None), 3),
        ((3, "", ""), None),
        ((4, "http://d.example/é", FAKE_RECORD), None),
        ((4, "http://d.example/é", FAKE_RECORD), None),
        ((None, None, "long " * 2_000_000), None),
    ]
    pages_df = with_conflicting_columns(
        frame(PAGES_SCHEMA, [page for page, _ in cases]).repartition(3)
    )
    write_pages(pages_df, str(tmp_path), datetime(2024, 1, 8, tzinfo=timezone.utc))
    assert_rows_equal(
        read_page_catalogue(spark, str(tmp_path)).drop("url"),
        [
            (
                p[0],
                *compute_length_and_digest(p[2]),
                "revisit" if refers_to else "response",
                refers_to,
            )
            for p, refers_to in cases
        ],
    )

    records = read_directly(WarcReader(str(tmp_path), True, 1))
    responses = {
        row["record_id"]: row for row in records if row["record_type"] == "response"
    }
    assert {row["payload"].decode() for row in responses.values()} == {
        p[2] or "" for p, _ in cases
    }
    for row in (row for row in records if row["record_type"] == "revisit"):
        assert row["payload"] == b"" and row["date"] == "2024-01-08T00:00:00Z"
        assert responses[row["refers_to"]]["payload_digest"] == row["payload_digest"]
    assert all(
        gzip.open(file).read(10) == b"WARC/1.1\r\n" for file in tmp_path.iterdir()
    )


def test_payloads_below_min_shared_bytes_are_not_deduplicated(frame, tmp_path):
    pages_df = frame(
        PAGES_SCHEMA, [(n, "http://a.example/", "x" * (2 + n % 2)) for n in range(4)]
    )
    write_pages(pages_df, str(tmp_path), min_shared_bytes=3)
    payloads = [
        row["payload"] for row in read_directly(WarcReader(str(tmp_path), True, 1))
    ]
    assert sorted(payloads) == [b"", b"xx", b"xx", b"xxx"]


def test_empty_input_writes_no_records(spark, frame, tmp_path):
    write_pages(frame(PAGES_SCHEMA, []), str(tmp_path / "new"))
    assert_rows_equal(read_page_catalogue(spark, str(tmp_path / "new")), [])


def test_reads_third_party_archives(spark, foreign):
    records_df = read_warc(spark, foreign).select(
        "record_type", "fields", "http_head", "payload"
    )
    expected = [
        ("warcinfo", {"x-note": "one folded, two"}, None, b"software: test\r\n"),
        ("request", {}, "GET / HTTP/1.1\r\n\r\n", b""),
        ("response", {}, "HTTP/1.1 200 OK\r\n\r\n", b"\xff\x00"),
    ]
    assert_rows_equal(records_df, expected * 2)
    assert [
        len(WarcReader(foreign, True, size).partitions()) for size in (1, 10_000)
    ] == [2, 1]


@pytest.mark.parametrize(
    "condition, kinds",
    [
        (
            "record_type IN ('request', 'response') AND content_length > 20",
            ["response"],
        ),
        ("target_uri NOT LIKE '%.test/'", ["request"]),
        ("target_uri IS NULL", ["warcinfo"]),
    ],
)
def test_header_predicates_are_pushed_down(spark, foreign, condition, kinds):
    records_df = read_warc(spark, foreign, F.expr(condition))
    assert_rows_equal(records_df.select("record_type"), [(kind,) for kind in kinds * 2])
    assert not re.search(
        "Condition.*(record_type|target_uri|content_length)", get_query_plan(records_df)
    )


def test_downstream_filter_does_not_affect_source_dataframe(spark, foreign):
    records_df = read_warc(spark, foreign, F.col("target_uri").isNotNull())
    assert records_df.filter("record_type = 'request'").count() == 2
    assert records_df.count() == 4


def test_blocks_of_filtered_out_records_are_not_parsed(foreign):
    reader = PushdownWarcReader(foreign, True, 1)
    payload_filter = api.IsNotNull(("payload",))
    header_filter = api.EqualTo(("record_type",), "warcinfo")
    assert reader.pushFilters([header_filter, payload_filter]) == [payload_filter]
    with mock.patch.object(warc_source, "_read_http_head", side_effect=AssertionError):
        assert len(read_directly(reader)) == 2


def test_skipped_payloads_are_not_decompressed(own):
    # Corrupt the payload. A reader can only detect this if it decompresses the payload.
    data = bytearray(own.read_bytes())
    data[len(data) // 2] ^= 0xFF
    own.write_bytes(data)
    metadata_reader = WarcReader(
        str(own), True, 1, (api.EqualTo(("record_type",), "metadata"),)
    )
    assert [row["payload"] for row in read_directly(metadata_reader)] == [
        b"first",
        b"last",
    ]
    header_rows = read_directly(WarcReader(str(own), False, 1))
    assert [row["content_length"] for row in header_rows] == [5, len(RANDOM_BYTES), 4]
    with pytest.raises(gzip.BadGzipFile):
        read_directly(WarcReader(str(own), True, 1))


def test_reads_archive_concatenated_with_third_party_records(own):
    data = own.read_bytes()
    own.write_bytes(data + gzip.compress(b"".join(THIRD_PARTY_RECORDS)) + data)
    writer_payloads = [b"first", RANDOM_BYTES, b"last"]
    third_party_payloads = [b"software: test\r\n", b"", b"\xff\x00"]
    rows = read_directly(WarcReader(str(own), True, 1))
    assert [
        row["payload"] for row in rows
    ] == writer_payloads + third_party_payloads + writer_payloads


def test_archive_truncated_in_skipped_payload_raises(own):
    own.write_bytes(own.read_bytes()[: len(RANDOM_BYTES) // 2])
    with pytest.raises(EOFError):
        read_directly(WarcReader(str(own), False, 1))


@pytest.mark.parametrize(
    "damaged", [THIRD_PARTY_RECORDS[2][:-9], b"<html>", b"WARC/1.1\r\nX: y\r\n\r\n"]
)
def test_malformed_archive_raises(tmp_path, damaged):
    (tmp_path / "damaged.warc").write_bytes(THIRD_PARTY_RECORDS[0] + damaged)
    with pytest.raises(ValueError, match="damaged.warc"):
        read_directly(WarcReader(str(tmp_path), False, 1))


def test_sample_pages_round_trip(spark, sample_dir):
    pages = queries.read(spark, sample_dir, "pages").collect()
    catalogue_df = queries.archived_pages(spark, sample_dir).drop(
        "record_type", "refers_to"
    )
    assert_rows_equal(
        catalogue_df,
        [
            (page.page_id, *compute_length_and_digest(page.html), page.url)
            for page in pages
        ],
    )
