"""Round-trip tests for WARC files. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from rulesift.llm import (
    archived_pages,
    assemble_captures,
    read_records,
    warc_format,
    write_warc,
)
from rulesift.sources.tables import create_local_table
from tests.llm.samples import with_clashing_columns
from tests.tables import has_same_rows, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def get_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, join_path
):
    long_html = "<p>long</p>" * 300_000
    pages = [
        (1, "http://a.example/1", "same", 7),
        (7, "http://a.example/ü ?\r\nX: y", "same", None),
        (None, "http://a.example/2", "same", 7),
        (2, None, None, 3),
        (3, "", "", None),
        (4, "http://a.example/4", RECORD_LIKE_PAYLOAD, None),
        (5, "http://a.example/5", long_html, None),
    ]
    rows = [page[:3] for page in pages]
    path = str(tmp_path / "archives")
    write_warc(
        with_clashing_columns(create_local_table(spark, rows + rows[:2], PAGES_SCHEMA)),
        path,
    )
    captures = assemble_captures(read_records(spark, path))
    assert has_same_rows(
        archived_pages(captures),
        [
            (
                page_id,
                *get_length_and_digest(html),
                "revisit" if original_id else "response",
                original_id,
                url,
                3,
            )
            for page_id, url, html, original_id in pages
        ],
    )
    payloads = [
        bytes(p).decode() for (p,) in captures.select("response.payload").collect() if p
    ]
    assert sorted(payloads) == sorted(["same", RECORD_LIKE_PAYLOAD, long_html])


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    write_warc(
        create_local_table(spark, [(1, "http://a.example/p?q#f", "x")], PAGES_SCHEMA),
        f"{tmp_path}/out",
    )
    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert decompressor.eof
    request, response, metadata = members
    assert b"GET /p?q HTTP/1.1\r\nHost: a.example\r\n" in request
    assert response.startswith(b"WARC/1.1\r\n") and response.endswith(
        b"\r\n\r\nx\r\n\r\n"
    )
    assert b"WARC-Concurrent-To: <urn:uuid:" in metadata


def test_decodes_record_spanning_multiple_gzip_members():
    block = bytes(range(256)) * 70_000
    encoded = warc_format.encode_record({"WARC-Type": "resource"}, block)
    assert encoded.endswith(b"\0")
    assert [
        decoded for _, decoded in warc_format.decode_records(pa.py_buffer(encoded))
    ] == [block]


def make_record(record_type, record_id, *concurrent_ids):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
    return f"{header}Content-Length: 0\r\n\r\n\r\n\r\n".encode()


def test_resolves_concurrent_to_links_in_both_directions_across_files(spark, tmp_path):
    records_a = [
        make_record("warcinfo", "i"),
        make_record("request", "q1"),
        make_record("metadata", "m2", "r2", "q2"),
    ]
    records_b = [
        make_record("response", "r1", "q1"),
        make_record("metadata", "m1", "q1"),
        records_a[1],
    ]
    records_c = [
        make_record("revisit", "r2"),
        make_record("request", "q2"),
        make_record("request", "q3", "lost"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records_b)))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(b"".join(records_c)))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        captures, "response.record_id", "requests.record_id", "metadata.record_id"
    ) == [
        ("<r1>", ["<q1>"], ["<m1>"]),
        ("<r2>", ["<q2>"], ["<m2>"]),
        (None, ["<q3>"], []),
    ]


def test_corrupt_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_warc(create_local_table(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert archived_pages(
        assemble_captures(read_records(spark, f"{tmp_path}/out"))
    ).isEmpty()
